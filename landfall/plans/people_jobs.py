"""Reports over decoded person topics (``obj_people_*``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import people
from landfall.plans.decoded import IDENTITY, decoded_topics, topic_schemas
from landfall.plans.landing_jobs import topic_table
from landfall.plans.workspace import new_run
from landfall.sources.tables import read_table, remove_old_versions, replace_table, table_path, write_table

PEOPLE_PREFIX = "obj_people_"


def person_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct person messages that decode: identity columns and the 20 fields."""
    return decoded_topics(spark, folder, topic_schemas(spark, folder, prefix=PEOPLE_PREFIX))


def validate_person_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split decoded person records into a valid table and a quarantine with failed checks."""
    checked = people.validate_people(person_records(spark, folder))
    root = new_run(spark, "people-valid")
    checked.write.parquet(root + "/checked")
    stored = read_table(spark, root + "/checked")
    stored.where(F.col("valid")).select(*people.IDENTITY, *people.PERSON_FIELDS).write.parquet(root + "/valid")
    stored.where(~F.col("valid")).select(*people.IDENTITY, *people.PERSON_FIELDS, "failed").write.parquet(
        root + "/quarantine"
    )
    return stored.select("topic", "partition", "offset", "valid", "failed")


def type_person_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the typed person table."""
    out = new_run(spark, "people-typed") + "/typed"
    people.type_people(person_records(spark, folder)).write.parquet(out)
    return read_table(spark, out)


def infer_field_types(spark: SparkSession, folder: str) -> DataFrame:
    return people.infer_types(person_records(spark, folder))


def people_by_sex_and_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return people.sex_age_bands(person_records(spark, folder))


def link_people_by_shared_phone(spark: SparkSession, folder: str) -> DataFrame:
    return people.phone_clusters(person_records(spark, folder), new_run(spark, "people-phones"))


def duplicate_person_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return people.duplicate_candidates(person_records(spark, folder))


def people_from_landed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Person records joined to the landed accounts that the persons hold (table ``account_holders``)."""
    schemas = topic_schemas(spark, folder, prefix=PEOPLE_PREFIX)
    records = decoded_topics(spark, folder, schemas, keep=(*IDENTITY, "timestamp"), distinct=False)
    accounts, holders = (read_table(spark, table_path(folder, name)) for name in ("landed_accounts", "account_holders"))
    return people.with_accounts(records, accounts, holders)


def erase_tombstoned_people(spark: SparkSession, folder: str) -> DataFrame:
    """Land the person records, then erase what customers sent before they asked for deletion.

    Both the landed table and the quarantine, which holds payloads that don't
    decode, are replaced by the rows that stay, and the files that held the others
    are removed.
    """
    schemas, root = topic_schemas(spark, folder, prefix=PEOPLE_PREFIX), new_run(spark, "people-erased")
    messages = topic_table(spark, folder, sorted(schemas)).dropDuplicates(list(IDENTITY))
    landed = decoded_topics(spark, folder, schemas, keep=(*IDENTITY, "key"))
    write_table(landed, root + "/landed")
    undecoded = messages.where("value is not null").join(landed.select(*IDENTITY), list(IDENTITY), "left_anti")
    write_table(undecoded.select(*IDENTITY, "key", "value"), root + "/quarantine")
    erased = people.tombstones(messages)
    for name in ("landed", "quarantine"):
        table = f"{root}/{name}"
        replace_table(spark, table, people.erase_before(read_table(spark, table), erased))
        remove_old_versions(spark, table)
    return read_table(spark, root + "/landed").drop("key")
