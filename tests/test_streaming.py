"""Streaming jobs equal their batch counterparts, across micro-batch splits and restarts."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hydrocast.operators import observations, profiles, quarantine
from hydrocast.operators.quality import clean_headers
from hydrocast.sources import tables
from hydrocast.streaming import jobs as S


@pytest.fixture(scope="module")
def survey(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def landing(spark, survey):
    """The lines table rewritten as several files in shuffled order, one micro-batch each."""
    folder = tempfile.mkdtemp(prefix="landing-")
    lines = tables.ctd_lines(spark, survey)
    shuffled = lines.withColumn("_b", F.pmod(F.xxhash64("file_name", "line_no", "line"), F.lit(4)))
    for b in range(4):
        shuffled.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(f"{folder}/lines")
    deliveries = tables.file_deliveries(spark, survey)
    for b in range(3):
        deliveries.filter(F.pmod(F.col("delivery_id"), F.lit(3)) == b).coalesce(1).write.mode("append").parquet(
            f"{folder}/deliveries")
    return folder


def line_stream(spark, landing):
    return S.stream_table(spark, f"{landing}/lines", max_files_per_trigger=1).select("file_name", "line_no", "line")


def rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def fresh():
    base = tempfile.mkdtemp(prefix="stream-")
    return f"{base}/out", f"{base}/checkpoint"


def test_stream_facts_equal_batch_and_survive_restart(spark, survey, landing):
    sink, ck = fresh()
    out = S.stream_fact_profiles(spark, line_stream(spark, landing), sink, ck)
    batch = profiles.fact_profiles(tables.ctd_lines(spark, survey))
    assert rows(out, batch.columns) == rows(batch)
    again = S.stream_fact_profiles(spark, line_stream(spark, landing), sink, ck)
    assert again.count() == batch.count()


@pytest.mark.parametrize("name", ["dim_observations", "quarantine_monitor"])
def test_stored_streams_leave_readable_records_out(spark, survey, landing, monkeypatch, name):
    seen, fold = [], getattr(S, f"fold_{name}")
    monkeypatch.setattr(S, f"fold_{name}", lambda batch, current: seen.append(batch.count()) or fold(batch, current))
    getattr(S, f"stream_{name}")(spark, line_stream(spark, landing), *fresh())
    assert sum(seen) == quarantine.headers_and_unreadable_lines(tables.ctd_lines(spark, survey)).count()


def test_stream_casts_equal_batch(spark, survey, landing):
    root, ck = fresh()
    out = S.stream_dim_observations(spark, line_stream(spark, landing), root, ck)
    batch = observations.dim_observations(tables.ctd_lines(spark, survey))
    assert rows(out) == rows(batch)
    again = S.stream_dim_observations(spark, line_stream(spark, landing), root, ck)
    assert rows(again) == rows(batch)
    # A new checkpoint would count its batches from 0 again and seem to have nothing new.
    with pytest.raises(StreamingQueryException, match="another stream"):
        S.stream_dim_observations(spark, line_stream(spark, landing), root, fresh()[1])
    assert rows(S.stream_dim_observations(spark, line_stream(spark, landing), root, ck)) == rows(batch)


def test_stream_windows_and_quarantine(spark, survey, landing):
    src = tables.ctd_lines(spark, survey)
    root, ck = fresh()
    windows = S.stream_casts_by_window(spark, line_stream(spark, landing), root, ck)
    timed = clean_headers(src).filter(F.col("line_time").isNotNull())
    expected = timed.groupBy(S.six_hour_window(F.col("line_time")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("headers"))
    assert rows(windows) == rows(expected)
    assert all(r.window_start.hour % 6 == 0 for r in windows.collect())
    root, ck = fresh()
    monitor = S.stream_quarantine_monitor(spark, line_stream(spark, landing), root, ck)
    expected = quarantine.quarantine_bad_lines(src).groupBy("file_name").agg(F.count(F.lit(1)).alias("quarantined"))
    assert rows(monitor) == rows(expected)


def test_stream_deliveries(spark, survey, landing):
    deliveries = tables.file_deliveries(spark, survey)
    stream = S.stream_table(spark, f"{landing}/deliveries", max_files_per_trigger=1)
    root, ck = fresh()
    daily = S.stream_daily_deliveries(spark, stream, root, ck)
    expected = deliveries.groupBy(F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("file_name").alias("files"),
        F.count_distinct("sender").alias("senders"))
    assert rows(daily) == rows(expected)
    root, ck = fresh()
    stream = S.stream_table(spark, f"{landing}/deliveries", max_files_per_trigger=1)
    first = S.stream_dedup_deliveries(spark, stream, root, ck)
    pdf = deliveries.toPandas().sort_values(["arrived_at", "delivery_id"]).drop_duplicates("file_name")
    assert sorted(r.delivery_id for r in first.collect()) == sorted(pdf["delivery_id"].tolist())


def test_small_files_share_a_micro_batch(spark, survey):
    folder = tempfile.mkdtemp(prefix="many-files-")
    tables.file_deliveries(spark, survey).repartition(5).write.parquet(f"{folder}/file_deliveries.parquet")
    root, ck = fresh()
    first = S.stream_dedup_deliveries(spark, S.deliveries_stream(spark, folder), root, ck)
    assert first.count() == tables.file_deliveries(spark, survey).select("file_name").distinct().count()
    # The last batch may hold no data; it only ends the run.
    assert len([name for name in os.listdir(f"{ck}/sources/0") if name.isdigit()]) == 1
