"""Jobs agree with their SQL statements run in DuckDB over the same tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from hydrocast import jobs
from hydrocast.operators import (
    approx, casts, deliveries, model, observations, profiles, quarantine,
)
from hydrocast.plans import incremental, load
from hydrocast.streaming import jobs as streaming
TABLES = ["ctd_lines", "file_deliveries", "station_catalog"]


def rounded(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def run_sql(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


# Streams and stored-table reads end in the same result as their batch definitions.
SLOW_CASES = {
    "select_dimensions": model.SELECT_DIMENSIONS_SQL,
    "stream_fact_profiles": profiles.FACT_PROFILES_SQL,
    "stream_dim_observations": observations.DIM_OBSERVATIONS_SQL,
    "stream_quarantine_monitor": quarantine.QUARANTINED_PER_FILE_SQL,
    "stream_daily_deliveries": deliveries.DAILY_DELIVERIES_SQL,
    "stream_dedup_deliveries": deliveries.FIRST_DELIVERIES_SQL,
    "stream_casts_by_window": streaming.HEADERS_BY_WINDOW_SQL,
    "load_dataset": load.LOAD_DATASET_SQL,
    "write_partitioned_facts": load.WRITE_PARTITIONED_FACTS_SQL,
    "incremental_load": incremental.INCREMENTAL_LOAD_SQL,
    "restart_after_stop": incremental.INCREMENTAL_LOAD_SQL,
}


@pytest.mark.parametrize("name", sorted(SLOW_CASES))
def test_stream_and_store_jobs_match_sql(spark, data_root, name):
    path = os.path.join(data_root, "sf0.001")
    columns, expected = run_sql(path, SLOW_CASES[name])
    df = getattr(jobs, name)(spark, path)
    assert df.columns == columns
    got = Counter(tuple(rounded(v) for v in r) for r in df.collect())
    want = Counter(tuple(rounded(v) for v in r) for r in expected)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
