"""Delivery-log analytics: repeated, late and superseded file arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrocast.functions.geo import days_between
from hydrocast.operators.lines import CLASSIFIED_LINES_SQL_CTE, RECORDS_SQL_CTE, classified_lines_sql_cte
from hydrocast.operators.profiles import FACT_COLUMNS, FACT_COLUMNS_SQL, FACTS_SQL_CTE, fact_profiles, fact_rows
from hydrocast.operators.quality import CLEAN_HEADERS_SQL_CTES, clean_headers

LATE_AFTER_DAYS = 365.0


def redelivered_files(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Files delivered two or more times, with arrival span and stored line count."""
    repeated = deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    ).filter(F.col("deliveries") >= 2)
    stored = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("stored_lines"))
    return repeated.join(stored, "file_name", "left").select(
        "file_name", "deliveries", "first_arrival", "last_arrival",
        F.coalesce(F.col("stored_lines"), F.lit(0)).cast("bigint").alias("stored_lines"),
    )


def last_cast_per_file(lines: DataFrame) -> DataFrame:
    """Greatest cast time among each file's usable, timed header lines."""
    return (
        clean_headers(lines)
        .filter(F.col("line_time").isNotNull())
        .groupBy("file_name")
        .agg(F.max("line_time").alias("last_cast_at"))
    )


def late_deliveries(deliveries: DataFrame, lines: DataFrame, after_days: float = LATE_AFTER_DAYS) -> DataFrame:
    """Deliveries arriving more than ``after_days`` after the last cast in their file."""
    lag = days_between(F.col("last_cast_at"), F.col("arrived_at"))
    return (
        deliveries.select("delivery_id", "file_name", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"))
        .join(last_cast_per_file(lines), "file_name")
        .withColumn("lag_days", lag)
        .filter(F.col("lag_days") > after_days)
        .select("delivery_id", "file_name", "last_cast_at", "arrived_at", "lag_days")
    )


def sender_delivery_summary(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sender: deliveries, distinct files, late arrivals and arrival span."""
    late = late_deliveries(deliveries, lines).select("delivery_id", F.lit(1).alias("_late"))
    return (
        deliveries.join(late, "delivery_id", "left")
        .groupBy("sender")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("file_name").alias("files"),
            F.count("_late").alias("late"),
            F.min(F.col("arrived_at").cast("timestamp_ntz")).alias("first_arrival"),
            F.max(F.col("arrived_at").cast("timestamp_ntz")).alias("last_arrival"),
        )
    )


def superseded_files(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(F.col("supersedes").isNotNull()).select(
        F.col("supersedes").alias("file_name")
    ).distinct()


def apply_revisions(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The measurement fact rebuilt without the lines of superseded files."""
    current = lines.join(superseded_files(deliveries), "file_name", "left_anti")
    return fact_profiles(current)


def revision_changes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(old_file, new_file, observation_id, unchanged, removed, added) for each revised file.

    Measurement rows of the two files are compared as sets, so equal rows count once and a corrected
    reading is one row removed and one added. A file can be the old one of some pairs and the new one
    of others; its lines are parsed once. Null is a value like any other.
    """
    pairs = deliveries.where("supersedes is not null").select(
        F.col("supersedes").alias("old_file"), F.col("file_name").alias("new_file")).distinct()
    sides = pairs.select("*", F.inline(F.array(
        F.struct(F.col("old_file").alias("file_name"), F.lit(True).alias("is_old")),
        F.struct(F.col("new_file").alias("file_name"), F.lit(False).alias("is_old")))))
    rows = fact_rows(lines).join(sides, "file_name").groupBy("old_file", "new_file", *FACT_COLUMNS).agg(
        F.bool_or("is_old").alias("in_old"), F.bool_or(~F.col("is_old")).alias("in_new"))
    return rows.groupBy("old_file", "new_file", "observation_id").agg(
        F.count_if(F.col("in_old") & F.col("in_new")).alias("unchanged"),
        F.count_if(~F.col("in_new")).alias("removed"), F.count_if(~F.col("in_old")).alias("added"))


# ----- delivery audits in SQL (DuckDB), for cross-checking --------------------------
# Files delivered two or more times, with arrival span and stored line count.
REDELIVERED_FILES_SQL = """SELECT r.file_name, deliveries, first_arrival, last_arrival,
       CAST(coalesce(stored_lines, 0) AS BIGINT) AS stored_lines
FROM (
    SELECT file_name, CAST(count(*) AS BIGINT) AS deliveries,
           min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
    FROM file_deliveries GROUP BY file_name HAVING count(*) >= 2
) r
LEFT JOIN (SELECT file_name, count(*) AS stored_lines FROM ctd_lines GROUP BY file_name) s
    ON r.file_name = s.file_name"""

LATE_SQL_CTES = f"""{CLASSIFIED_LINES_SQL_CTE},
{CLEAN_HEADERS_SQL_CTES},
last_casts AS (
    SELECT file_name, max(line_time) AS last_cast_at FROM clean_headers
    WHERE line_time IS NOT NULL GROUP BY file_name
),
late AS (
    SELECT * FROM (
        SELECT d.delivery_id, d.file_name, l.last_cast_at, d.arrived_at,
               CAST(date_diff('microsecond', l.last_cast_at, d.arrived_at) AS DOUBLE) / 86400000000.0::DOUBLE
                   AS lag_days
        FROM file_deliveries d JOIN last_casts l ON d.file_name = l.file_name
    ) WHERE lag_days > {LATE_AFTER_DAYS}
)"""

# Deliveries arriving more than a year after the last cast in their file.
LATE_DELIVERIES_SQL = f"""WITH {LATE_SQL_CTES}
SELECT delivery_id, file_name, last_cast_at, arrived_at, lag_days FROM late"""

# Per sender: deliveries, distinct files, late arrivals and arrival span.
SENDER_DELIVERY_SUMMARY_SQL = f"""WITH {LATE_SQL_CTES}
SELECT d.sender, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT d.file_name) AS BIGINT) AS files,
       CAST(count(l.delivery_id) AS BIGINT) AS late,
       min(d.arrived_at) AS first_arrival, max(d.arrived_at) AS last_arrival
FROM file_deliveries d LEFT JOIN late l ON d.delivery_id = l.delivery_id
GROUP BY d.sender"""

# The fact without the lines of superseded files.
APPLY_REVISIONS_SQL = f"""WITH current_lines AS (
    SELECT * FROM ctd_lines
    WHERE file_name NOT IN (SELECT supersedes FROM file_deliveries WHERE supersedes IS NOT NULL)
),
{classified_lines_sql_cte("current_lines")},
{RECORDS_SQL_CTE},
{FACTS_SQL_CTE}
SELECT {FACT_COLUMNS_SQL} FROM facts"""

# One row per file: its first delivery (least arrival, then least delivery_id).
FIRST_DELIVERIES_SQL = """SELECT delivery_id, file_name, cruise, sender, arrived_at, supersedes
FROM file_deliveries
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, delivery_id) = 1"""

# Deliveries, files and senders per calendar day of arrival.
DAILY_DELIVERIES_SQL = """SELECT CAST(arrived_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT file_name) AS BIGINT) AS files, CAST(count(DISTINCT sender) AS BIGINT) AS senders
FROM file_deliveries GROUP BY 1"""

# What each revised file changed per cast, its rows taken as a set.
REVISION_CHANGES_SQL = f"""WITH {CLASSIFIED_LINES_SQL_CTE},
{RECORDS_SQL_CTE},
{FACTS_SQL_CTE},
pairs AS (SELECT DISTINCT supersedes AS old_file, file_name AS new_file FROM file_deliveries WHERE supersedes IS NOT NULL),
old_rows AS (SELECT DISTINCT old_file, new_file, {FACT_COLUMNS_SQL} FROM pairs JOIN facts ON file_name = old_file),
new_rows AS (SELECT DISTINCT old_file, new_file, {FACT_COLUMNS_SQL} FROM pairs JOIN facts ON file_name = new_file),
changes AS (
    SELECT 'unchanged' AS change, * FROM (FROM old_rows INTERSECT FROM new_rows)
    UNION ALL SELECT 'removed', * FROM (FROM old_rows EXCEPT FROM new_rows)
    UNION ALL SELECT 'added', * FROM (FROM new_rows EXCEPT FROM old_rows)
)
SELECT old_file, new_file, observation_id, count(*) FILTER (change = 'unchanged') AS unchanged,
       count(*) FILTER (change = 'removed') AS removed, count(*) FILTER (change = 'added') AS added
FROM changes GROUP BY ALL"""
