"""Reproducible synthetic records, sized by the topics they stand in for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import synthetic as syn
from landfall.functions.avro import encode_rows
from landfall.operators.records import decode_records
from landfall.plans.decoded import topic_schemas
from landfall.plans.landing_jobs import topic_table
from landfall.plans.workspace import new_run
from landfall.sources.topics import publish_files, read_topic_files

PEOPLE_PREFIX = "obj_people_"
IDENTITY = ("topic", "partition", "offset")

# Layout of a person record: field name and how its value is drawn.
PERSON_LAYOUT = (
    ("Name", ("words", 1)),
    ("Address1", ("words", 20)),
    ("Address2", ("words", 20)),
    ("Address3", ("words", 20)),
    ("Address4", ("words", 20)),
    ("Address5", ("words", 20)),
    ("Description1", ("words", 15)),
    ("Description2", ("words", 20)),
    ("Description3", ("words", 20)),
    ("Sex", ("choice", ["M", "F"])),
    ("Age", ("double", 1.0, 80.0)),
    ("Phone1", ("long", 9_000_000_000, 9_999_999_999)),
    ("Phone2", ("long", 9_000_000_000, 9_999_999_999)),
    ("Phone3", ("long", 9_000_000_000, 9_999_999_999)),
    ("Dob", ("date", 1950, 2018)),
    ("Doj", ("date", 1950, 2018)),
    ("CustomerId", ("words", 1)),
    ("FBid", ("words", 1)),
    ("Height", ("double", 5.0, 7.0)),
    ("Index", ("words", 1)),
)


def person_value(seed: int, keys: list[Column], name: str, rule: tuple) -> Column:
    kind = rule[0]
    if kind == "words":
        return syn.words(seed, keys, name, rule[1])
    if kind == "choice":
        return syn.choice(seed, keys, name, rule[1])
    if kind == "double":
        return syn.uniform_double(seed, keys, name, rule[1], rule[2]).cast("string")
    if kind == "long":
        return syn.uniform_long(seed, keys, name, rule[1], rule[2]).cast("string")
    if kind == "date":
        return syn.calendar_date(seed, keys, name, rule[1], rule[2])
    raise ValueError(kind)


def generate_people(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` person records with ids 0..n-1; the same seed and n give the same rows."""
    keys = [F.col("id")]
    return spark.range(n).select(
        "id", *[person_value(seed, keys, name, rule).alias(name) for name, rule in PERSON_LAYOUT]
    )


def people_volume(spark: SparkSession, folder: str) -> int:
    """Rows of the person topics, repeats included: the size the generator matches."""
    return topic_table(spark, folder).where(F.col("topic").startswith(PEOPLE_PREFIX)).count()


def generate_people_table(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    return generate_people(spark, people_volume(spark, folder), seed)


def person_schema(spark: SparkSession, folder: str) -> str:
    schemas = topic_schemas(spark, folder, prefix=PEOPLE_PREFIX)
    if not schemas:
        raise LookupError("no movement instruction for a person topic")
    return schemas[sorted(schemas)[0]]


def generate_and_publish_people(
    spark: SparkSession, folder: str, seed: int = 7, topic: str = "obj_people_generated"
) -> DataFrame:
    """Generate person records, publish each as a keyless Avro message, read the topic back decoded."""
    schema = person_schema(spark, folder)
    people = generate_people(spark, people_volume(spark, folder), seed)
    topic_dir = new_run(spark, "generated") + "/" + topic
    publish_files(encode_rows(people, schema), F.col("value"), topic, topic_dir)
    return decode_records(read_topic_files(spark, topic_dir, [topic]), schema)


def generate_word_text(spark: SparkSession, folder: str, n_words: int = 12, seed: int = 7) -> DataFrame:
    keys = [F.col(c) for c in IDENTITY]
    return topic_table(spark, folder).select(*IDENTITY, syn.words(seed, keys, "words", n_words).alias("words"))


def generate_calendar_dates(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    keys = [F.col(c) for c in IDENTITY]
    return topic_table(spark, folder).select(*IDENTITY, syn.calendar_date(seed, keys, "day", 1950, 2018).alias("day_text"))


def generate_uniform_values(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    keys = [F.col(c) for c in IDENTITY]
    return topic_table(spark, folder).select(
        *IDENTITY,
        syn.uniform_double(seed, keys, "age", 1.0, 80.0).cast("string").alias("age"),
        syn.uniform_long(seed, keys, "phone", 9_000_000_000, 9_999_999_999).cast("string").alias("phone"),
        syn.choice(seed, keys, "sex", ["M", "F"]).alias("sex"),
    )
