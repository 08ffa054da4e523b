"""Lines a load leaves out, with the reason.

* ``too_many_fields``: a header with more than 14 fields or a record with more
  than 7.
* ``bad_number``: a header whose year, month, day, hour, minute, degrees or
  minutes token is present but is neither a number nor a missing marker.
* ``bad_date``: every usable header line of a cast whose merged year, month
  and day form no real date.

The first two are per-line flags computed in the scan stage; ``bad_date``
needs the merged cast, so those header lines are joined back to the small set
of failing casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrocast.functions import text as T
from hydrocast.operators.lines import (
    BLANK, CLASSIFIED_LINES_SQL_CTE, HEADER, RECORD, RECORDS_SQL_CTE, header_bad_number, observation_key, prepare_lines,
    split_headers, split_records, usable_headers,
)
from hydrocast.operators.observations import CAST_MERGE_SQL_CTES, REAL_DATE_SQL, bad_date_observations

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines quarantined on their own: too many fields or a malformed number."""
    prepared = prepare_lines(lines)
    headers = split_headers(prepared).filter(F.col("too_many_fields") | F.col("bad_number")).select(
        "file_name", "line_no", "line",
        F.when(F.col("too_many_fields"), F.lit("too_many_fields"))
        .otherwise(F.lit("bad_number")).alias("reason"),
    )
    records = split_records(prepared).filter(F.col("too_many_fields")).select(
        "file_name", "line_no", "line", F.lit("too_many_fields").alias("reason")
    )
    return headers.unionByName(records)


def headers_and_unreadable_lines(lines: DataFrame) -> DataFrame:
    """The few lines from which casts and the quarantine are built: all but readable records and blanks."""
    # Headers have at least twelve fields, so one search finds them together with the unreadable records.
    kept = lines.where(T.has_more_tokens(T.strip_carriage_return(F.col("line")), T.MAX_RECORD_FIELDS))
    return prepare_lines(kept).select("file_name", "line_no", "line", "kind")


def quarantine_with_bad_casts(lines: DataFrame, bad_casts: DataFrame) -> DataFrame:
    """All quarantined lines, given the casts whose merged date is impossible.

    One pass over the text: header and record lines are tokenized once and
    flagged on their own; header lines without a flag are then matched
    against ``bad_casts`` (one small row per failing cast) by a left join.
    """
    prepared = prepare_lines(lines).filter(F.col("kind") != BLANK)
    split = prepared.select(
        "file_name", "line_no", "line", "kind", T.tokens_once(F.col("text")).alias("_tokens")
    )
    tokens = F.col("_tokens")
    n = F.size(tokens)
    header = F.col("kind") == HEADER
    line_reason = (
        F.when(header & (n > T.MAX_HEADER_FIELDS), F.lit("too_many_fields"))
        .when(header & header_bad_number(tokens), F.lit("bad_number"))
        .when(~header & (n > T.MAX_RECORD_FIELDS), F.lit("too_many_fields"))
    )
    flagged = split.select(
        "file_name", "line_no", "line",
        F.when(header, observation_key(T.token(tokens, 0), T.token(tokens, 1))).alias("observation_id"),
        line_reason.alias("line_reason"),
    ).filter(F.col("line_reason").isNotNull() | F.col("observation_id").isNotNull())
    # Lines with a reason of their own match no cast, and are spread over all tasks of the join.
    apart = F.xxhash64("file_name", "line_no").cast("string")
    flagged = flagged.withColumn("observation_id", F.when(F.col("line_reason").isNull(), F.col("observation_id")).otherwise(apart))
    failing = bad_casts.select("observation_id", F.lit(True).alias("_bad_date"))
    reason = F.coalesce(F.col("line_reason"), F.when(F.col("_bad_date"), F.lit("bad_date")))
    return (
        flagged.join(failing, "observation_id", "left")
        .select("file_name", "line_no", "line", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """All quarantined lines with their reason; repeated input rows repeat."""
    return quarantine_with_bad_casts(lines, bad_date_observations(lines))


# ----- quarantine in SQL (DuckDB), for cross-checking -------------------------------
QUARANTINED_SQL_CTE = f"""{CLASSIFIED_LINES_SQL_CTE},
{RECORDS_SQL_CTE},
{CAST_MERGE_SQL_CTES},
quarantined AS (
    SELECT file_name, line_no, line,
           CASE WHEN too_many_fields THEN 'too_many_fields' ELSE 'bad_number' END AS reason
    FROM headers WHERE too_many_fields OR bad_number
    UNION ALL
    SELECT file_name, line_no, line, 'too_many_fields' FROM record_tokens WHERE len(tok) > {T.MAX_RECORD_FIELDS}
    UNION ALL
    SELECT file_name, line_no, line, 'bad_date' FROM header_merge
    WHERE observation_id IN (SELECT observation_id FROM merged WHERE NOT ({REAL_DATE_SQL}))
)"""

# Lines a load leaves out, with the reason.
QUARANTINE_BAD_LINES_SQL = f"""WITH {QUARANTINED_SQL_CTE}
SELECT * FROM quarantined"""

# Quarantined lines counted per file.
QUARANTINED_PER_FILE_SQL = f"""WITH {QUARANTINED_SQL_CTE}
SELECT file_name, CAST(count(*) AS BIGINT) AS quarantined FROM quarantined GROUP BY file_name"""
