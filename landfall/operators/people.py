"""Decoded person records: validation, typing, type inference, profiles, linking.

A person record has 20 text fields (``PERSON_FIELDS``).  The rules for a
number and a y-M-d date are in ``landfall.functions.text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import INTEGER, NUMBER, as_bigint, as_date, as_double, is_number, name_key
from landfall.operators.accounts import latest_accounts
from landfall.operators.graphs import connected_components

PERSON_FIELDS = (
    "Name Address1 Address2 Address3 Address4 Address5 Description1 Description2 Description3 "
    "Sex Age Phone1 Phone2 Phone3 Dob Doj CustomerId FBid Height Index"
).split()
PHONES = ("Phone1", "Phone2", "Phone3")
IDENTITY = ("topic", "partition", "offset")


def _in_range(value, lo, hi):
    return (value >= lo) & (value < hi)


def _year_in(date_col, lo=1950, hi=2018):
    return F.coalesce(F.year(date_col).between(lo, hi), F.lit(False))


def person_checks(df: DataFrame) -> list[tuple[str, object]]:
    """(name, passes) for each check, in reporting order, on exact text."""
    age = as_double(F.col("Age"))
    height = as_double(F.col("Height"))
    phones_ok = F.lit(True)
    for p in PHONES:
        phones_ok = phones_ok & F.coalesce(
            F.col(p).rlike(r"^[0-9]{10}\z") & _in_range(F.col(p).try_cast("bigint"), 9_000_000_000, 9_999_999_999),
            F.lit(False),
        )
    return [
        ("sex", F.coalesce(F.col("Sex").isin("M", "F"), F.lit(False))),
        ("age", F.coalesce(_in_range(age, 1.0, 80.0), F.lit(False))),
        ("phones", phones_ok),
        ("dob", _year_in(as_date(F.col("Dob")))),
        ("doj", _year_in(as_date(F.col("Doj")))),
        ("height", F.coalesce(_in_range(height, 5.0, 7.0), F.lit(False))),
    ]


def validate_people(df: DataFrame) -> DataFrame:
    """Each record's checks: ``valid`` and the comma-joined names of failed checks."""
    checks = person_checks(df)
    failed = F.concat_ws(",", *[F.when(~ok, F.lit(name)) for name, ok in checks])
    return df.withColumn("failed", failed).withColumn("valid", F.col("failed") == "")


def type_people(df: DataFrame, keep=IDENTITY) -> DataFrame:
    """Person fields with Age/Height as double, phones as bigint, dates as date.

    Values are trimmed of spaces first; what does not parse becomes null.
    """
    typed = {
        "Age": lambda c: as_double(F.trim(c)),
        "Height": lambda c: as_double(F.trim(c)),
        "Phone1": lambda c: as_bigint(F.trim(c)),
        "Phone2": lambda c: as_bigint(F.trim(c)),
        "Phone3": lambda c: as_bigint(F.trim(c)),
        "Dob": lambda c: as_date(F.trim(c)),
        "Doj": lambda c: as_date(F.trim(c)),
    }
    return df.select(
        *keep, *[typed[f](F.col(f)).alias(f) if f in typed else F.col(f) for f in PERSON_FIELDS]
    )


def infer_types(df: DataFrame, fields=PERSON_FIELDS, share: float = 0.95) -> DataFrame:
    """Narrowest of bigint, double, date, string that ``share`` of each field's values hold."""
    long = df.unpivot([], list(fields), "field", "raw").select("field", F.trim("raw").alias("v")).where(
        F.col("v") != ""
    )
    counts = long.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_nonempty"),
        F.count_if(F.col("v").rlike(INTEGER)).alias("n_bigint"),
        F.count_if(F.col("v").rlike(NUMBER)).alias("n_double"),
        F.count_if(as_date(F.col("v")).isNotNull()).alias("n_date"),
    )
    need = F.col("n_nonempty") * share
    inferred = (
        F.when(F.col("n_bigint") >= need, F.lit("bigint"))
        .when(F.col("n_double") >= need, F.lit("double"))
        .when(F.col("n_date") >= need, F.lit("date"))
        .otherwise(F.lit("string"))
    )
    parsed = (
        F.when(inferred == "bigint", F.col("n_bigint"))
        .when(inferred == "double", F.col("n_double"))
        .when(inferred == "date", F.col("n_date"))
        .otherwise(F.col("n_nonempty"))
    )
    names = F.array(*[F.lit(f) for f in fields])
    all_fields = df.sparkSession.range(1).select(F.explode(names).alias("field"))
    profiled = counts.select("field", inferred.alias("inferred_type"), "n_nonempty", parsed.alias("n_parsed"))
    return all_fields.join(profiled, "field", "left").select(
        "field",
        F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
        F.coalesce("n_nonempty", F.lit(0)).cast("bigint").alias("n_nonempty"),
        F.coalesce("n_parsed", F.lit(0)).cast("bigint").alias("n_parsed"),
    )


def sex_age_bands(df: DataFrame) -> DataFrame:
    """Records per exact Sex value and ten-year band of a numeric Age."""
    band = F.when(is_number(F.col("Age")), (F.floor(F.col("Age").try_cast("double") / 10) * 10).try_cast("int"))
    return df.groupBy(F.col("Sex"), band.alias("age_band")).agg(F.count(F.lit(1)).alias("n"))


def duplicate_candidates(df: DataFrame) -> DataFrame:
    """(normalised name, date of birth) pairs shared by two or more records."""
    keyed = df.select(
        *IDENTITY, name_key(F.col("Name")).alias("name_key"), as_date(F.col("Dob")).alias("dob")
    ).where((F.col("name_key") != "") & F.col("dob").isNotNull())
    return (
        keyed.groupBy("name_key", "dob")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*IDENTITY)).alias("first"))
        .where(F.col("n") >= 2)
        .select(
            "name_key",
            "dob",
            "n",
            F.col("first.topic").alias("first_topic"),
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
        )
    )


def phone_clusters(df: DataFrame, folder: str) -> DataFrame:
    """Records connected through shared phone numbers, in clusters of two or more.

    Records get 64-bit ids, kept in a table under ``folder``.  Every phone links its
    records to the smallest id among them, so a phone with very many records is a
    star and never meets in one task; the clusters are the connected components.
    """
    spark = df.sparkSession
    phones = F.array_distinct(F.array(*[F.col(p) for p in PHONES]))
    df.select(F.monotonically_increasing_id().alias("node"), *IDENTITY, phones.alias("phones")).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    carried = records.select("node", F.explode("phones").alias("phone")).where("phone is not null and phone <> ''")
    first = carried.groupBy("phone").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = carried.join(first, "phone").select(F.col("node").alias("a"), F.col("first").alias("b"))
    members = records.join(connected_components(links, f"{folder}/clusters"), "node")
    groups = members.groupBy("component").agg(F.min(F.struct(*IDENTITY)).alias("first"), F.count(F.lit(1)).alias("group_size"))
    named = [F.col(f"first.{c}").alias(f"group_{c}") for c in IDENTITY]
    return members.join(groups.where("group_size > 1"), "component").select(*IDENTITY, *named, "group_size")


def with_accounts(people: DataFrame, accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """Each (customer, account) pair of ``holders`` with the customer's newest record and the account's latest version.

    ``people`` has the message identity and ``timestamp`` beside the fields.
    Pairs with a null or empty id, or without a match on either side, are left out.
    """
    pairs = holders.where("customer_id <> '' and account_number <> ''").select("customer_id", "account_number").distinct()
    newest = F.max(F.struct("timestamp", *IDENTITY, "Name", "Dob", "Phone1")).alias("p")
    persons = people.groupBy(F.col("CustomerId").alias("customer_id")).agg(newest)
    held = latest_accounts(accounts).withColumnRenamed("ACCOUNTNUMBER", "account_number")
    return pairs.join(persons, "customer_id").join(held, "account_number").select(
        "customer_id", "account_number", *[f"p.{c}" for c in (*IDENTITY, "Name", "Dob", "Phone1")],
        "FIRST_NAME", "LAST_NAME", "PHONE_NO", "COUNTRY", "AuditColumn",
    )


def tombstones(messages: DataFrame) -> DataFrame:
    """Per topic, partition and key, the last message that asks for deletion (a key without a value)."""
    asked = messages.where("key is not null and value is null")
    return asked.groupBy("topic", "partition", "key").agg(F.max("offset").alias("erased_before"))


def erase_before(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """The rows that no later tombstone of their key erases; rows without a key stay."""
    marked = rows.join(erased, ["topic", "partition", "key"], "left")
    kept = marked.where("erased_before is null or offset >= erased_before")
    return kept.select(rows.columns)
