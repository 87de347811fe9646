"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    backoff_scores,
    byte_pairs,
    decontamination,
    link_trust,
    near_duplicates,
    periodic_runs,
    quality,
    repeated_passages,
    secret_scan,
    target_sampling,
    token_store,
    toxicity,
    vector_search,
)
from landfall.llm.texts import held_out
from landfall.plans.workspace import new_run

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

ADDRESS_RULES = (
    link_trust.Rule("allow", "org", "/"),
    link_trust.Rule("block", "example.org", "/es/"),
    link_trust.Rule("block", "example.org", "/en/1"),
    link_trust.Rule("allow", "com", "/fr/"),
    link_trust.Rule("block", "com", "/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is kept out of training."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels").where(~held_out()))
    return judged(documents, model.scores("text"), 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; a fifth of the labels is kept out of training."""
    documents = table(spark, folder, "documents")
    model = quality.fit_quality(documents, table(spark, folder, "labels").where(~held_out()))
    return judged(documents, model.scores("text"), 0.3)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    run = new_run(spark, "vectors")
    vectors = vector_search.usable(table(spark, folder, "embeddings"), "vec_id", "embedding")
    vector_search.build_index(vectors, f"{run}/index")
    return vector_search.search_index(spark, f"{run}/index", vectors.where("vec_id % 20 = 0"), f"{run}/found", count=20)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by how well the other documents' n-grams predict it."""
    return backoff_scores.backoff_scores(table(spark, folder, "documents"), new_run(spark, "ngrams"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document, with a digest of those that the fixed rules find."""
    documents = table(spark, folder, "documents")
    model = secret_scan.fit_secrets(documents, new_run(spark, "secrets"))
    found = documents.select("doc_id", secret_scan.secret_spans("text", model).alias("spans"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    spans = F.col("spans")
    return found.select(
        "doc_id",
        *[number(kind) for kind in secret_scan.KINDS],
        F.sha2(joined(F.filter(spans, lambda s: s["kind"] != secret_scan.MODEL)), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files and report on them as read back."""
    path = new_run(spark, "tokens") + "/ids"
    token_store.write_tokens(table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), path, END_ID)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32(token_store.packed_ids("codes")).alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80 % of their two-word shingles; the first of a group is kept."""
    groups = near_duplicates.near_duplicate_groups(
        table(spark, folder, "documents"), new_run(spark, "near-duplicates"), width=2, percent=80
    )
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items occur in every document, and how many of its words they take."""
    found = decontamination.find_benchmarks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    items = F.col("hits.items")
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into byte-pair ids and decode them, with digests of both."""
    tokens = byte_pairs.round_trip_column("text", tokenizer_file(BYTE_TOKENIZER))
    return table(spark, folder, "documents").select("doc_id", tokens.alias("t")).select(
        "doc_id",
        (F.octet_length("t.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, with a digest of the words that stay."""
    cleaned = repeated_passages.drop_repeated_passages(table(spark, folder, "documents"), new_run(spark, "passages"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of the documents whose words are most like the benchmark's."""
    drawn = target_sampling.resample(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), new_run(spark, "sample"), longest=1
    )
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def collapsed_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the strongest one, and digests of all and of the collapsed text."""
    found = documents.select("doc_id", periodic_runs.periodic_runs("text").alias("r")).select("doc_id", "r.*")
    best = F.get("runs", "strongest")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by address rules and the links between hosts."""
    return link_trust.judge_pages(table(spark, folder, "pages"), ADDRESS_RULES, new_run(spark, "links"))
