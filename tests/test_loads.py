"""Full, repeated and incremental loads through the versioned store."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import lines_df
from hydrocast.operators import observations, profiles
from hydrocast.plans import incremental, load
from hydrocast.plans.store import TableStore
from hydrocast.sources import tables


@pytest.fixture(scope="module")
def survey(data_root):
    return os.path.join(data_root, "sf0.001")


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_load_replace_and_failed_check(spark, survey):
    lines = tables.ctd_lines(spark, survey)
    catalog = tables.station_catalog(spark, survey)
    root = tempfile.mkdtemp(prefix="dataset-")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first = lines.filter(F.col("file_name").isin(names[: len(names) // 2]))
    out = counts(load.replace_reload(spark, lines, catalog, root, first))
    facts = profiles.fact_profiles(lines)
    dims = observations.dim_observations(lines)
    assert out["fact_profiles"] == facts.count()
    assert out["dim_observations"] == dims.count()
    assert out["dim_stations"] == catalog.count()
    stored = load.read_dataset_table(spark, root, "fact_profiles")
    assert stored.select("_load_id").distinct().count() == 1
    assert stored.select("_row_id").distinct().count() == stored.count()
    assert multiset(stored, facts.columns) == multiset(facts, facts.columns)
    before = TableStore(spark, root).latest()["version"]
    # A catalog with a repeated station fails the checks and publishes nothing.
    bad_catalog = catalog.unionByName(catalog.limit(1))
    with pytest.raises(load.LoadCheckError):
        load.load_dataset(spark, lines, bad_catalog, root)
    assert TableStore(spark, root).latest()["version"] == before


def test_stamp_row_ids(spark, survey):
    facts = profiles.fact_profiles(tables.ctd_lines(spark, survey))
    r = load.stamp_row_ids(facts).collect()[0]
    assert r.n_rows == r.distinct_row_ids == facts.count()
    assert r.distinct_load_ids == 1
    per = Counter(x.profile_id for x in facts.select("profile_id").collect())
    assert r.duplicate_profile_rows == sum(n for n in per.values() if n > 1)


def test_partitioned_write_builds_facts_once(spark):
    built = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def station(n):
        built.add(1)
        return f"A{n % 3}"

    facts = spark.range(0, 3000, 1, 4).select("id", station("id").alias("station"))
    out = load.write_partitioned_facts(spark, facts, tempfile.mkdtemp(prefix="facts-"))
    assert {r.station: r.n_rows for r in out.collect()} == {"A0": 1000, "A1": 1000, "A2": 1000}
    assert built.value == 3000


def test_partitioned_write_reads_back(spark, survey):
    facts = profiles.fact_profiles(tables.ctd_lines(spark, survey))
    root = tempfile.mkdtemp(prefix="facts-")
    out = {r.station: r.n_rows for r in load.write_partitioned_facts(spark, facts, root).collect()}
    assert out == dict(Counter(r.station for r in facts.select("station").collect()))
    stored = TableStore(spark, root).read("fact_profiles", schema=facts.schema)
    assert multiset(stored, facts.columns) == multiset(facts, facts.columns)


@pytest.mark.parametrize("batches", [1, 3])
def test_incremental_equals_full_build(spark, survey, batches):
    lines = tables.ctd_lines(spark, survey)
    deliveries = tables.file_deliveries(spark, survey)
    catalog = tables.station_catalog(spark, survey)
    delivered = lines.join(deliveries.select("file_name").distinct(), "file_name", "left_semi").distinct()
    root = tempfile.mkdtemp(prefix="incr-")
    out = counts(incremental.incremental_load(spark, lines, deliveries, catalog, root, batches=batches))
    dims = observations.dim_observations(delivered)
    facts = profiles.fact_profiles(delivered)
    assert out == {"dim_stations": catalog.count(), "dim_observations": dims.count(),
                   "fact_profiles": facts.count()}
    assert multiset(incremental.stored_observations(spark, root), dims.columns) == multiset(dims, dims.columns)
    assert multiset(incremental.stored_facts(spark, root), facts.columns) == multiset(facts, facts.columns)


def test_restart_after_stop(spark, survey):
    lines = tables.ctd_lines(spark, survey)
    deliveries = tables.file_deliveries(spark, survey)
    catalog = tables.station_catalog(spark, survey)
    root = tempfile.mkdtemp(prefix="incr-")
    with pytest.raises(incremental.LoadInterrupted):
        incremental.incremental_load(spark, lines, deliveries, catalog, root, batches=3, stop_in_batch=1)
    assert sum(k.startswith(incremental.FACT_PART) for k in TableStore(spark, root).latest()["tables"]) == 1
    resumed = counts(incremental.incremental_load(spark, lines, deliveries, catalog, root, batches=3))
    unbroken = tempfile.mkdtemp(prefix="incr-")
    assert resumed == counts(incremental.incremental_load(spark, lines, deliveries, catalog, unbroken, batches=3))
    for read in (incremental.stored_facts, incremental.stored_observations):
        columns = [c for c in read(spark, root).columns if not c.startswith("_")]
        assert multiset(read(spark, root), columns) == multiset(read(spark, unbroken), columns)


def test_later_batch_changes_earlier_cast(spark):
    # Made-up lines: the second file sorts first, so its header wins once it arrives.
    first = "QX0103 A01 A01 2001 3 4 5 6 42 30.0 N 144 45.0 E"
    earlier = "QX0103 A01 A01 2001 3 4 1 2 42 30.0 N 144 45.0 E"
    lines = lines_df(spark, [("b.txt", 1, first), ("a.txt", 1, earlier)])
    deliveries = spark.createDataFrame(
        [(1, "b.txt", "2020-01-01 00:00:00"), (2, "a.txt", "2021-01-01 00:00:00")],
        "delivery_id bigint, file_name string, arrived_at string",
    ).withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
    catalog = spark.createDataFrame([("A01", 1, 1.0, 1, 1.0, 1)],
                                    "station_id string, lat_deg bigint, lat_min double, lon_deg bigint, lon_min double, depth bigint")
    root = tempfile.mkdtemp(prefix="incr-")
    incremental.incremental_load(spark, lines, deliveries, catalog, root, batches=2)
    cast = incremental.stored_observations(spark, root).collect()[0]
    assert (cast.observed_at.hour, cast.observed_at.minute) == (1, 2)


def test_strict_load_names_bad_lines_and_publishes_nothing(spark):
    rows = [
        ("f", 1, "QX0103 A01 A01 2001 3 4 5 6 42 30.0 N 144 45.0 E"),
        ("f", 2, "QX0103 A01 10.50 4.1 33.2 4.0 26.3"),
        ("f", 3, "QX0103 A01 10.50 4.1 33.2 4.0 26.3 7 8"),
    ]
    catalog = spark.createDataFrame(
        [("A01", 42, 30.0, 144, 45.0, 100)],
        "station_id string, lat_deg bigint, lat_min double, lon_deg bigint, lon_min double, depth bigint",
    )
    root = tempfile.mkdtemp(prefix="strict-")
    with pytest.raises(load.LoadCheckError, match="f:3"):
        load.load_dataset(spark, lines_df(spark, rows), catalog, root, on_error="fail")
    assert TableStore(spark, root).latest() is None
    out = counts(load.load_dataset(spark, lines_df(spark, rows), catalog, root))
    assert out["quarantine"] == 1


def test_later_deliveries_are_taken_up(spark, survey):
    lines, deliveries = tables.ctd_lines(spark, survey), tables.file_deliveries(spark, survey)
    catalog = tables.station_catalog(spark, survey)
    root = tempfile.mkdtemp(prefix="later-")
    early = deliveries.where("delivery_id % 2 = 0")
    incremental.incremental_load(spark, lines, early, catalog, root, batches=2)
    incremental.incremental_load(spark, lines, deliveries, catalog, root, batches=2)
    delivered = lines.join(deliveries.select("file_name").distinct(), "file_name", "left_semi").distinct()
    facts = profiles.fact_profiles(delivered)
    assert multiset(incremental.stored_facts(spark, root), facts.columns) == multiset(facts, facts.columns)
    parts = len(TableStore(spark, root).latest()["tables"])
    incremental.incremental_load(spark, lines, deliveries, catalog, root, batches=2)
    assert len(TableStore(spark, root).latest()["tables"]) == parts


def test_a_store_that_cannot_be_read_is_not_taken_for_empty(spark):
    with pytest.raises(AnalysisException):
        TableStore(spark, tempfile.mkdtemp(prefix="missing-")).latest()
