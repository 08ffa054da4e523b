"""Free member queries, other station codes, samples and estimates, on made-up survey rows."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import lines_df
from hydrocast import jobs
from hydrocast.operators import approx, lines, model, observations, profiles
from hydrocast.operators.ordering import with_places
from hydrocast.sources import stations, tables


@pytest.fixture(scope="module")
def survey(data_root):
    return os.path.join(data_root, "sf0.001")


def test_members_are_filtered_ordered_and_paged(spark):
    table = spark.createDataFrame(
        [("A01", 34, 50.0), ("A02", 35, None), ("A03", 35, 70.0), ("B01", 35, 90.0), ("A04", 35, 60.0)],
        "station_id string, lat_deg int, depth double")
    page = model.member_rows(table, "dim_stations", ["station_id"], "station_id like 'A%' and lat_deg = 35",
                             order=["-depth", "station_id"], offset=1, limit=2)
    assert [r.station_id for r in page.collect()] == ["A04", "A02"]
    with pytest.raises(ValueError, match="unknown member"):
        model.member_rows(table, "dim_stations", ["colour"])
    with pytest.raises(AnalysisException):
        model.member_rows(table, "dim_stations", ["station_id"], "colour = 'red'")


def test_casts_are_filtered_by_time(spark):
    casts = spark.sql("""select * from values ('X_A01', timestamp_ntz'2001-05-01 10:00:00'), ('Y_A01', timestamp_ntz'1999-05-01 10:00:00'),
        ('Z_A01', null) as t(observation_id, observed_at)""")
    found = model.member_rows(casts, "dim_observations", ["observation_id"], "observed_at >= '2000-01-01'")
    assert [r.observation_id for r in found.collect()] == ["X_A01"]


def test_other_station_codes_start_casts_only_when_asked_for(spark):
    rows = lines_df(spark, [
        ("a.txt", 1, "QX1204 A35 A35 2012 4 9 7 30 36 12.50 N 14 41.25 E"),
        ("a.txt", 2, "QX1204 A35 10.00 15.2000 38.1000 15.1980 28.2500"),
    ])
    assert observations.dim_observations(rows).count() == 0
    wider = lines.with_station_codes(rows, r"A\d\d")
    cast = observations.dim_observations(wider).first()
    assert (cast.observation_id, cast.station_id, cast.latitude) == ("QX1204_A35", "A35", pytest.approx(36 + 12.5 / 60))
    assert profiles.fact_profiles(wider).count() == 1


def test_scanned_lines_have_distinct_positions_in_file_order(spark, survey):
    rows = jobs.scan_lines(spark, survey).select("file_name", "line_no", "pos").collect()
    assert len(rows) == tables.ctd_lines(spark, survey).count() == len({r.pos for r in rows})
    by_pos = [(r.file_name, r.line_no) for r in sorted(rows, key=lambda r: r.pos)]
    assert by_pos == sorted(by_pos)


def test_samples_hold_whole_casts(spark):
    facts = spark.range(40_000).selectExpr("concat('C', id div 10, '_A01') as observation_id", "id as pressure")
    sizes = [r["count"] for r in approx.sample_casts(facts, 0.25).groupBy("observation_id").count().collect()]
    assert set(sizes) == {10}
    assert abs(len(sizes) - 1000) < 5 * (4000 * 0.25 * 0.75) ** 0.5


def test_estimated_cast_counts_are_close(spark):
    facts = spark.range(60_000).selectExpr("concat('A0', id % 2) as station", "concat('C', id div 3) as observation_id")
    exact = dict(facts.distinct().groupBy("station").count().collect())
    estimated = dict(approx.approx_distinct_observations(facts).collect())
    assert estimated == {station: pytest.approx(n, rel=0.05) for station, n in exact.items()}


def test_station_catalog_serves_member_queries(spark, survey):
    table = stations.dim_stations(tables.station_catalog(spark, survey))
    assert model.member_rows(table, "dim_stations", model.STATION_MEMBERS).count() == table.count()


def test_requests_to_the_models(spark):
    # Made-up casts and stored measurement rows.
    casts = spark.sql("""select * from values ('X_A01', 'A01', timestamp_ntz'2001-05-01 10:00:00', 35d, 140d),
        ('Y_A01', 'A01', timestamp_ntz'2001-09-01 10:00:00', 36d, 140d), ('Z_A01', 'A01', null, null, 140d),
        ('Z_a01', 'a01', timestamp_ntz'2003-01-01 00:00:00', 35d, 140d), ('Z_A%', 'A%', timestamp_ntz'2003-01-01 00:00:00', 35d, 140d)
        as t(observation_id, station_id, observed_at, latitude, longitude)""")

    def ask(*args, table=casts, model_name="dim_observations", **options):
        return [tuple(str(v) if hasattr(v, "year") else v for v in r) for r in model.query_model(table, model_name, *args, **options).collect()]

    year = "2001-01-01 00:00:00"
    assert ask(["station_id", "observed_at.year"], count=True, order=["-casts", "station_id"]) == [
        (1, "A01", year, 2), (2, "A%", "2003-01-01 00:00:00", 1), (3, "A01", None, 1), (4, "a01", "2003-01-01 00:00:00", 1)]
    assert ask(["station_id"], order=["-station_id"], offset=1, limit=1) == [(1, "A01")]
    assert ask(["station_id"], filters=[("station_id", "contains", "%")]) == [("A%",)]
    assert ask(["observation_id"], filters=[("station_id", "starts with", "A"), ("observed_at", "<", "2001-06-01 00:00:00")]) == [("X_A01",)]
    assert sorted(ask(["observation_id"], filters=[("latitude", ">", 35), ("station_id", "equals", "A01")])) == [("Y_A01",)]
    assert ask([], count=True) == [(5,)]

    facts = spark.sql("select * from values ('r1', 'A01', 'X_A01', 1d, 5d), ('r2', 'A01', 'X_A01', 1d, 5d) "
                      "as t(_row_id, station, observation_id, pressure, temperature)")
    assert ask(["station", "pressure"], table=facts, model_name="fact_profiles") == [("A01", 1.0)] * 2
    assert ask(["station"], table=facts, model_name="fact_profiles") == [("A01",)]
    with pytest.raises(ValueError, match="stored"):
        model.distinct_dimensions(facts.drop("_row_id"), ["profile_id"])
    assert sorted(ask(["profile_id"], table=facts, model_name="fact_profiles")) == [("r1",), ("r2",)]
    stations = spark.createDataFrame([("A01", 41), ("A02", 41), ("A03", None)], "station_id string, lat_deg int")
    assert ask(["lat_deg"], table=stations, model_name="dim_stations", count=True, order=["lat_deg"]) == [(1, 41, 2), (2, None, 1)]

    for wrong in [dict(members=["colour"]), dict(members=["station_id"], filters=[("colour", "=", 1)]),
                  dict(members=["station_id"], filters=[("station_id", "<", "A")]), dict(members=["observed_at.century"]),
                  dict(members=["station_id"], order=["latitude"]), dict(members=["station_id.year"])]:
        with pytest.raises(ValueError):
            model.query_model(casts, "dim_observations", **wrong)
    with pytest.raises(ValueError):
        model.query_model(facts, "fact_profiles", ["station"], count=True)
    with pytest.raises(ValueError):
        model.query_model(facts, "facts", ["station"])


def test_places_follow_the_order_over_many_tasks(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"))
    placed = with_places(rows, [F.desc("v")]).collect()
    assert sorted((r.place, r.v) for r in placed) == [(i + 1, 4999 - i) for i in range(5000)]


def test_casts_at_every_station_of_the_catalog(spark):
    # Made-up headers: codes with special characters, a mixed pair of codes, and a default cast with an impossible date.
    head = "QX1204 {} {} 2012 {} 7 30 36 12.50 N 14 41.25 E"
    pairs = [("A01", "A01", "4 9"), ("A35", "A35", "4 9"), ("B_1.*", "A01", "4 9"), ("a35", "a35", "4 9"), ("B99", "A01", "4 9"),
             ("A02", "A35", "4 9"), ("A02", "A02", "2 30"), ("A03", "A35", "2 30"), ("A04", "A04", "4 9"), ("A04", "A35", "5 9")]
    rows = lines_df(spark, [("a.txt", i, head.format(*p)) for i, p in enumerate(pairs, 1)] + [("a.txt", 20, "QX1204 A35 10.00 5.0"), ("a.txt", 21, "")])
    catalog = spark.createDataFrame([("A35",), ("B_1.*",), (None,)], "station_id string")
    found = {r.observation_id: (r.station_id, r.recovered) for r in observations.catalog_station_casts(rows, catalog).collect()}
    known = {r.observation_id for r in observations.dim_observations(rows).collect()}
    assert found == {"QX1204_A01": ("A01", False), "QX1204_A35": ("A35", True), "QX1204_B_1.*": ("B_1.*", True),
                     "QX1204_A02": ("A02", True), "QX1204_A04": ("A04", False)}
    assert known == {k for k, (_, recovered) in found.items() if not recovered}
    assert profiles.fact_profiles(lines.with_catalog_stations(rows, catalog)).count() == 1
