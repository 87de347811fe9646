"""Landed account records: merge versions, history, profiles and protection.

A landed account table has the 25 text fields of the account schema (a null
landed as "") and ``AuditColumn``, the landing time in epoch milliseconds.
One account number may have several versions; the latest has the greatest
``AuditColumn`` and, on a tie, the greatest text fields compared in schema
order by code point (Spark compares strings by UTF-8 bytes, which orders
them by code point).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.text import tidy_name, trimmed
from landfall.sources.tables import path_exists, read_table, replace_table

ACCOUNT_FIELDS = (
    "GENDER ACCOUNTNUMBER EMPLOYEE_ID BANK_IDNTFIER_ID ADDRESS_LINE_1 ADDRESS_LINE_2 ADDRESS_LINE_3 "
    "CITY STATE POSTAL_CODE COUNTRY ADR_TYPE BANK PHONE_NO EMAIL_ADDRESS DESIGNATION PASSPORT_NUMBER "
    "NATIONAL_IDENTIFICATION_NUMBER DRIVERS_LICENSE NATIONALITY BIOMETREIC INSTANCEID DATE FIRST_NAME LAST_NAME"
).split()
AUDIT = "AuditColumn"
KEY = "ACCOUNTNUMBER"
ACCOUNT_COLUMNS = (*ACCOUNT_FIELDS, AUDIT)


def _version_order(fields=ACCOUNT_FIELDS) -> Column:
    """A struct whose ordering is the version order: audit time, then the fields."""
    return F.struct(F.col(AUDIT).alias("__audit"), *[F.col(f) for f in fields])


def latest_accounts(accounts: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Latest version of each non-empty account number, merged into ``current``.

    The max of a struct (audit time, all 25 fields) is the latest row itself,
    so this is one hash aggregation with map-side partial maxima: a busy
    account costs one partial row per task.  Merging the same input again
    changes nothing.
    """
    rows = accounts.select(*ACCOUNT_COLUMNS)
    if current is not None:
        rows = rows.unionByName(current.select(*ACCOUNT_COLUMNS))
    return (
        rows.where(F.col(KEY) != "")
        .groupBy(KEY)
        .agg(F.max(_version_order()).alias("v"))
        .select(*[F.col("v").getField(f).alias(f) for f in ACCOUNT_FIELDS], F.col("v.__audit").alias(AUDIT))
    )


def merge_into_current(accounts: DataFrame, current_path: str) -> str | None:
    """Merge account rows into the current-state table at ``current_path``.

    The table (created if absent) then holds the latest version of every
    account number seen so far; merging the same rows again changes nothing.
    Returns the directory with the replaced files, if any.
    """
    spark = accounts.sparkSession
    current = read_table(spark, current_path) if path_exists(spark, current_path) else None
    return replace_table(spark, current_path, latest_accounts(accounts, current))


def set_aside_accounts(accounts: DataFrame) -> DataFrame:
    """Rows that cannot be merged: an empty account number."""
    return accounts.where(F.col(KEY) == "")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column exactly."""
    return df.distinct()


def dedupe_table(spark: SparkSession, path: str) -> str | None:
    """Replace the landed table at ``path`` by its distinct rows."""
    return replace_table(spark, path, dedupe_rows(read_table(spark, path)))


DAY_MS = 86_400_000


def version_history(accounts: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """Versions of each account: number, validity interval, changed fields.

    Rows of one account with equal audit time collapse to the greatest by
    field order (a partial aggregation).  The ordered scan then runs per
    account and day of audit time: within a day, a window gives the previous
    version and the next audit time; across days, a window over one summary
    row per (account, day) carries in the versions before the day (their
    count and the last one) and the next day's first audit time.  A day holds
    at most one row per landing micro-batch, so no task sees an account's
    whole history however long it grows.
    """
    fields = F.struct(*[F.col(f) for f in ACCOUNT_FIELDS])
    versions = (
        accounts.where(F.col(KEY) != "")
        .groupBy(KEY, AUDIT)
        .agg(F.max(fields).alias("v"))
        .withColumn("bucket", F.floor(F.col(AUDIT) / bucket_ms))
    )
    days = Window.partitionBy(KEY).orderBy("bucket")
    summary = (
        versions.groupBy(KEY, "bucket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(AUDIT).alias("first_audit"),
            F.max_by("v", F.col(AUDIT)).alias("last"),
        )
        .select(
            KEY,
            "bucket",
            F.coalesce(F.sum("n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
            F.lag("last").over(days).alias("carry"),
            F.lead("first_audit").over(days).alias("next_audit"),
        )
    )
    within = Window.partitionBy(KEY, "bucket").orderBy(AUDIT)
    rows = versions.join(summary, [KEY, "bucket"])
    prev = F.coalesce(F.lag("v").over(within), F.col("carry"))
    valid_to = F.coalesce(F.lead(AUDIT).over(within), F.col("next_audit"))
    scanned = rows.select(
        KEY,
        AUDIT,
        "v",
        prev.alias("prev"),
        (F.col("before") + F.row_number().over(within)).cast("int").alias("version"),
        valid_to.alias("valid_to_ms"),
    )
    changed = F.concat_ws(
        ",", *[F.when(F.col("v").getField(f) != F.col("prev").getField(f), F.lit(f)) for f in ACCOUNT_FIELDS]
    )
    return scanned.select(
        KEY,
        "version",
        F.col(AUDIT).alias("valid_from_ms"),
        "valid_to_ms",
        F.col("valid_to_ms").isNull().alias("is_current"),
        changed.alias("changed_fields"),
    )


_OUTER_SPACE = r"(?U)^\s+|\s+$"


def normalized(col: Column) -> Column:
    """Outer white space removed, upper-cased."""
    return F.upper(F.regexp_replace(col, _OUTER_SPACE, ""))


def accounts_by_country(accounts: DataFrame) -> DataFrame:
    """Current accounts per country (trimmed, upper-cased COUNTRY)."""
    return (
        latest_accounts(accounts)
        .groupBy(normalized(F.col("COUNTRY")).alias("country"))
        .agg(F.count(F.lit(1)).alias("n_accounts"))
    )


def fill_profile(df: DataFrame, fields=ACCOUNT_FIELDS) -> DataFrame:
    """Per text column: rows, empty values, blank values, distinct values.

    The table is unpivoted to (column_name, value) and counted per distinct
    (column, value) pair first (partially aggregated before the shuffle);
    the per-column totals then add those counts, and the number of pairs is
    the distinct count, with no row expansion.
    """
    long = df.unpivot([], list(fields), "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.regexp_replace(F.col("value"), r"(?U)\s", "") == ""
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).alias("n_empty"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("n_blank"),
        F.count(F.col("value")).alias("n_distinct"),
    )


def batch_sizes(accounts: DataFrame) -> DataFrame:
    """Rows and distinct account numbers per landing micro-batch (audit stamp).

    Counted per (stamp, account) first, then per stamp, with no row expansion.
    """
    per_account = accounts.groupBy(AUDIT, KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_account.groupBy(F.col(AUDIT).alias("audit_ms")).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_accounts"),
    )


# Kinds of personal or secret values, each recognised by a pattern over the
# value with outer spaces removed.
DAY = r"^([0-9]{4}([-./])[0-9]{1,2}\2[0-9]{1,2}|[0-9]{1,2}([-./])[0-9]{1,2}\3[0-9]{4})$"  # looks like a phone number
SENSITIVE_PATTERNS = {
    "email": r"^[^@\s]+@[^@\s]+\.[A-Za-z]{2,}$",
    "phone": r"^\+?[0-9][0-9 ().-]{6,18}[0-9]$",
    "passport": r"^[A-Z]{1,2}[0-9]{6,9}$",
    "national_id": r"^([0-9]{4} [0-9]{4} [0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{12})$",
    "drivers_license": r"^[A-Z]{2}-?[0-9]{2}-?[0-9]{6,11}$",
    "card_or_account": r"^[0-9]{13,19}$",
    "biometric": r"^[A-Za-z0-9+/=]{32,}$",
}
# Column names that announce personal data even where values vary in form.
SENSITIVE_NAME_HINTS = {
    "email": r"(?i)e_?mail",
    "phone": r"(?i)phone|mobile",
    "passport": r"(?i)passport",
    "national_id": r"(?i)national_?id|ssn|aadhaar",
    "drivers_license": r"(?i)licen[cs]e",
    "biometric": r"(?i)biomet",
    "person_name": r"(?i)(first|last|full|sur)_?name",
    "personal_id": r"(?i)employee|staff|customer_?id",
    "card_or_account": r"(?i)account_?n|iban|card_?n",
    "address": r"(?i)address|street|^city$|postal|zip",
}
SENSITIVE_SHARE = 0.5


def _kind_of(value: Column) -> Column:
    v = F.regexp_replace(value, _OUTER_SPACE, "")
    expr = F.lit(None).cast("string")
    for kind, pattern in reversed(list(SENSITIVE_PATTERNS.items())):
        expr = F.when(v.rlike(pattern), F.lit(kind)).otherwise(expr)
    return F.when(~v.rlike(DAY), expr)


def sensitive_columns(df: DataFrame, fields=ACCOUNT_FIELDS, share: float = SENSITIVE_SHARE) -> DataFrame:
    """Which text columns hold personal or secret data, and of which kind.

    Every non-blank value is matched against the patterns above (JVM regular
    expressions, in one pass over an unpivoted table).  A column is sensitive
    when at least ``share`` of its non-blank values are of one kind, or when
    its name names personal data.  Where the name says what the column holds,
    that is the reported kind; otherwise the kind its values match most.
    """
    long = df.unpivot([], list(fields), "column_name", "value").where(
        F.regexp_replace(F.col("value"), r"(?U)\s", "") != ""
    )
    per_kind = long.groupBy("column_name", _kind_of(F.col("value")).alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    totals = per_kind.groupBy("column_name").agg(
        F.sum("n").alias("n_values"),
        F.max_by(F.struct("kind", "n"), F.when(F.col("kind").isNotNull(), F.col("n")).otherwise(F.lit(-1))).alias("top"),
    )
    hint = F.lit(None).cast("string")
    for kind, pattern in reversed(list(SENSITIVE_NAME_HINTS.items())):
        hint = F.when(F.col("column_name").rlike(pattern), F.lit(kind)).otherwise(hint)
    top_share = F.when(F.col("top.kind").isNotNull(), F.col("top.n") / F.col("n_values")).otherwise(F.lit(0.0))
    by_values = top_share >= share
    names = F.array(*[F.lit(f) for f in fields])
    profiled = totals.select(
        "column_name",
        F.col("n_values").cast("bigint").alias("n_values"),
        F.when(F.col("top.kind").isNotNull(), F.col("top.n")).otherwise(F.lit(0)).cast("bigint").alias("n_matched"),
        top_share.alias("match_share"),
        F.coalesce(hint, F.when(by_values, F.col("top.kind"))).alias("kind"),
        (by_values | hint.isNotNull()).alias("sensitive"),
    )
    all_columns = df.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    return all_columns.join(profiled, "column_name", "left").select(
        "column_name",
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_matched"),
        F.coalesce("match_share", F.lit(0.0)).alias("match_share"),
        F.coalesce(F.col("kind"), hint).alias("kind"),
        F.coalesce(F.col("sensitive"), hint.isNotNull()).alias("sensitive"),
    )


def mask_value(col: Column, kind: str) -> Column:
    """A masked form of a value: its shape stays, the identifying part goes.

    Letters become ``x`` and digits ``9``, except the last few characters of
    numbers (so a reader can still tell two values apart by hand) and the
    domain of e-mail addresses.  Empty values stay empty.
    """
    if kind == "email":
        local = F.regexp_extract(col, r"^([^@]*)@", 1)
        domain = F.regexp_extract(col, r"@(.*)$", 1)
        return F.when(col.contains("@"), F.concat(F.substring(local, 1, 1), F.lit("***@"), domain)).otherwise(
            _shape(col)
        )
    if kind in ("phone", "national_id", "card_or_account", "passport", "drivers_license", "personal_id"):
        n = F.length(col)
        keep = F.least(F.lit(4), F.floor(n / 3).cast("int"))
        head = F.left(col, F.greatest(n - keep, F.lit(0)))
        return F.concat(_shape(head), F.right(col, keep))
    if kind == "person_name":
        return F.when(F.length(col) > 0, F.concat(F.left(col, F.lit(1)), F.lit("."))).otherwise(col)
    return F.when(F.length(col) > 0, F.lit("[redacted]")).otherwise(col)


def _shape(col: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(col, r"\p{L}", "x"), r"\p{N}", "9")


def mask_columns(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Copy of ``df`` in masked form.

    Columns in ``kinds`` are masked as a whole.  In every other text column
    each value that matches a sensitive pattern is masked, however few they are.
    """

    def masked(name: str, data_type: str) -> Column:
        col = F.col(name)
        if name in kinds:
            return mask_value(col, kinds[name])
        if data_type != "string":
            return col
        kind, expr = _kind_of(col), col
        for each in SENSITIVE_PATTERNS:
            expr = F.when(kind == each, mask_value(col, each)).otherwise(expr)
        return expr

    return df.select(*[masked(name, data_type).alias(name) for name, data_type in df.dtypes])


def change_summary(accounts: DataFrame) -> DataFrame:
    """Per landing batch (audit stamp): accounts inserted, updated and landed unchanged.

    A version is an insert when it is an account's first, unchanged when no
    field differs from the previous version, and an update otherwise.  Built
    on ``version_history``, so it inherits its bucketed scan.
    """
    history = version_history(accounts)
    kind = (
        F.when(F.col("version") == 1, F.lit("inserted"))
        .when(F.col("changed_fields") == "", F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return history.groupBy(F.col("valid_from_ms").alias("audit_ms")).agg(
        F.count_if(kind == "inserted").alias("n_inserted"),
        F.count_if(kind == "updated").alias("n_updated"),
        F.count_if(kind == "unchanged").alias("n_unchanged"),
    )


def account_versions(accounts: DataFrame) -> DataFrame:
    """Every version of every account with the audit time from which on it was the latest."""
    at_once = accounts.where(F.col(KEY) != "").groupBy(KEY, F.col(AUDIT).alias("valid_from_ms"))
    versions = at_once.agg(F.max(F.struct(*ACCOUNT_FIELDS)).alias("v"))
    return versions.select(*[F.col("v").getField(f).alias(f) for f in ACCOUNT_FIELDS], "valid_from_ms")


def real_day(text: Column) -> Column:
    """The day of a padded yyyy-MM-dd, dd/MM/yyyy or yyyy-MM-ddTHH:mm:ss text, null when it isn't a real one."""
    time = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    iso = text.rlike(rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T{time})?\z")
    return F.when(iso, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")).when(
        text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(text, "dd/MM/yyyy")
    )


def standardised(accounts: DataFrame) -> DataFrame:
    """The rows with one spelling per gender and country, real dates, tidy names and nulls for empty fields."""
    clean = {name: trimmed(F.col(name)) for name in ACCOUNT_FIELDS}
    gender, country = F.upper(clean["GENDER"]), F.upper(clean["COUNTRY"])
    clean |= {
        "GENDER": F.when(gender == "MALE", "M").when(gender == "FEMALE", "F").otherwise(gender),
        "COUNTRY": F.when(country == "INDIA", "IN").otherwise(country),
        "ADR_TYPE": F.upper(clean["ADR_TYPE"]),
        "NATIONALITY": F.upper(clean["NATIONALITY"]),
        "DATE": real_day(clean["DATE"]),
        "FIRST_NAME": tidy_name(F.col("FIRST_NAME")),
        "LAST_NAME": tidy_name(F.col("LAST_NAME")),
    }
    return accounts.select(*[column.alias(name) for name, column in clean.items()], AUDIT)
