"""Prepare a folder of documents for training, stage by stage.

Toxic documents, near copies and documents with benchmark passages go; secrets
in the others are masked; what stays is encoded into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import byte_pairs, decontamination, jobs, near_duplicates, secret_scan, toxicity
from landfall.llm.texts import bound_batches
from landfall.plans.workspace import new_run


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more; the classifier is fitted on the labelled ones.

    Null and empty texts score as a text without known words does.
    """
    bound_batches(spark)
    model = toxicity.fit_toxicity(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.where(model.scores("text") < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles.

    Of several rows with the same id and text one stays.  Of different texts under one id all
    stay or, where one of them is a copy of an earlier document, none.  Rows without an id
    and rows with null or empty texts all stay.
    """
    bound_batches(spark)
    groups = near_duplicates.near_duplicate_groups(docs, new_run(spark, "pipeline-copies"))
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    several = docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id")
    once = docs.join(several, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    rows = docs.join(several, "doc_id", "left_anti").unionByName(once)
    return rows.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stems from the benchmark; null and empty texts stay."""
    bound_batches(spark)
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = decontamination.find_benchmarks(rows, jobs.table(spark, sf_dir, "benchmark"))
    return found.where(~decontamination.contaminated()).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and bring the character counts up to date.

    Null texts stay null and have a null count; empty ones count 0.
    """
    bound_batches(spark)
    model = secret_scan.fit_secrets(docs, new_run(spark, "pipeline-secrets"))
    masked = docs.withColumn("text", secret_scan.redact("text", secret_scan.secret_spans("text", model)))
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (packed little-endian unsigned 32-bit integers) and their number.

    Null and empty texts have no ids and the number 0.
    """
    bound_batches(spark)
    encoded = docs.select("doc_id", byte_pairs.encode_column("text", jobs.tokenizer_file(jobs.BYTE_TOKENIZER)).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again as the next one's input."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), new_run(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
