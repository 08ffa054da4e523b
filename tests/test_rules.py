"""Line rules on small hand-made inputs, with values worked out by hand.

All cruise lines below are made up for the tests.
"""

import datetime as dt
import hashlib
import re

import pytest

from conftest import lines_df
from hydrocast.operators import lines as L
from hydrocast.operators import observations, profiles, quality, quarantine

BASE_HEADER = "QX0103 A01 A01 2001 3 4 5 6 42 30.0 N 144 45.0 E"
BASE_RECORD = "QX0103 A01 10.50 4.1 33.2 4.0 26.3"


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def kinds(spark, texts):
    rows = [("f", i, t) for i, t in enumerate(texts)]
    out = {r.line_no: r.kind for r in L.classify_lines(lines_df(spark, rows)).collect()}
    return [out[i] for i in range(len(texts))]


def dims_of(spark, texts, file_name="f"):
    rows = [(file_name, i + 1, t) for i, t in enumerate(texts)]
    return {r.observation_id: r for r in observations.dim_observations(lines_df(spark, rows)).collect()}


def test_classification(spark):
    texts = [
        BASE_HEADER, BASE_RECORD, "", "   ", "\t", " \r", "END", "　 ",
        BASE_HEADER.replace("A01 A01", "A25 A25"),
        BASE_HEADER.replace("A01 A01", "A35 A35"),
        " " + BASE_HEADER,
        BASE_HEADER.replace("144 45.0", "95 45.0"),
        BASE_HEADER.lower(),
        BASE_HEADER + " trailing text",
        BASE_HEADER.replace(" ", "\t"),
        BASE_HEADER.replace(" ", "　"),
    ]
    assert kinds(spark, texts) == [
        "header", "record", "blank", "blank", "blank", "blank", "record", "blank",
        "header", "record", "record", "record", "record", "header", "header", "header",
    ]


def test_sample_lines(spark):
    texts = [
        "RV0406   A12   A12   2004 11  3   6 25   39 15.6 N 141 30.3 E",
        "RV0406   A12         .00  14.2015  33.6120  14.2009",
        "RV0406   A17   A17   2004 11  5  22  5   38  6.2500  41  0.0",
    ]
    d = dims_of(spark, texts)
    full, short = d["RV0406_A12"], d["RV0406_A17"]
    assert full.observed_at == dt.datetime(2004, 11, 3, 6, 25)
    assert full.latitude == pytest.approx(39.26)
    assert full.longitude == pytest.approx(141.505)
    assert short.observed_at == dt.datetime(2004, 11, 5, 22, 5)
    assert short.latitude == pytest.approx(38 - 6.25 / 60)
    assert short.longitude is None
    facts = profiles.fact_profiles(lines_df(spark, [("f", i, t) for i, t in enumerate(texts)])).collect()
    assert len(facts) == 1
    f = facts[0]
    assert (f.pressure, f.temperature, f.salinity, f.potential_temp, f.density) == (0.0, 14.2015, 33.612, 14.2009, None)
    assert f.profile_id == "d3193165fcd7a57c1af699e0ea2afdb4"


def test_clock_overflow_and_hemispheres(spark):
    texts = [
        BASE_HEADER.replace("5 6", "24 60"),
        BASE_HEADER.replace("QX0103", "QX0104").replace(" N ", " S ").replace(" E", " W"),
        BASE_HEADER.replace("QX0103", "QX0105").replace(" N ", " ").replace(" E", ""),
        BASE_HEADER.replace("QX0103", "QX0106")[:-2],
    ]
    d = dims_of(spark, texts)
    assert d["QX0103_A01"].observed_at == dt.datetime(2001, 3, 5, 1, 0)
    assert d["QX0104_A01"].latitude == pytest.approx(41.5)
    assert d["QX0104_A01"].longitude == pytest.approx(143.25)
    assert d["QX0105_A01"].latitude == pytest.approx(41.5)
    assert d["QX0105_A01"].longitude is None
    assert d["QX0106_A01"].longitude == pytest.approx(143.25)


def test_signed_hemispheres_on_request(spark):
    texts = [
        BASE_HEADER,
        BASE_HEADER.replace("QX0103", "QX0104").replace(" N ", " S ").replace(" E", " W"),
        BASE_HEADER.replace("QX0103", "QX0105").replace(" N ", " ").replace(" E", ""),
    ]
    rows = [("f", i + 1, t) for i, t in enumerate(texts)]
    d = {r.observation_id: r for r in observations.dim_observations(lines_df(spark, rows), signed=True).collect()}
    assert d["QX0103_A01"].latitude == pytest.approx(42.5)
    assert d["QX0103_A01"].longitude == pytest.approx(144.75)
    assert d["QX0104_A01"].latitude == pytest.approx(-42.5)
    assert d["QX0104_A01"].longitude == pytest.approx(-144.75)
    # No letters: the fields shift left, the latitude's hemisphere field holds 144 (not N),
    # and the longitude has no hemisphere field at all.
    assert d["QX0105_A01"].latitude == pytest.approx(-42.5)
    assert d["QX0105_A01"].longitude is None


def test_first_value_per_column_in_line_order(spark):
    later = BASE_HEADER.replace("5 6", "1 2")
    shifted = "QX0103 A01 A01 2001 3 4 5 6 42 30.0 144 45.0"
    d = dims_of(spark, [BASE_HEADER, later])
    assert d["QX0103_A01"].observed_at == dt.datetime(2001, 3, 4, 5, 6)
    # Line order is (file_name, line_no): the earlier file wins even when listed later.
    rows = [("b", 1, BASE_HEADER), ("a", 9, later)]
    got = observations.dim_observations(lines_df(spark, rows)).collect()[0]
    assert got.observed_at == dt.datetime(2001, 3, 4, 1, 2)
    # A shifted header followed by a full one mixes fields: lon_deg 45.0 from the first,
    # lon_min and lon_dir from the second.
    m = dims_of(spark, [shifted, BASE_HEADER])["QX0103_A01"]
    assert m.latitude == pytest.approx(42 - 30.0 / 60)
    assert m.longitude == pytest.approx(45.0 + 45.0 / 60)


def test_quarantine_reasons(spark):
    texts = [
        BASE_HEADER.replace("QX0103", "QX0201").replace("2001 3 4", "2001 2 30"),
        BASE_HEADER.replace("QX0103", "QX0202").replace("30.0 N", "30.0N"),
        BASE_HEADER.replace("QX0103", "QX0203") + " extra",
        BASE_RECORD + " 1 2",
        BASE_RECORD,
        "",
        BASE_HEADER.replace("QX0103", "QX0204").replace("A01 A01", "A35 A35"),
    ]
    rows = [("f", i, t) for i, t in enumerate(texts)]
    got = sorted((r.line_no, r.reason) for r in quarantine.quarantine_bad_lines(lines_df(spark, rows)).collect())
    assert got == [(0, "bad_date"), (1, "bad_number"), (2, "too_many_fields"),
                   (3, "too_many_fields"), (6, "too_many_fields")]
    d = dims_of(spark, texts)
    assert "QX0201_A01" not in d and "QX0202_A01" not in d and "QX0203_A01" not in d


def test_record_numbers_and_hashes(spark):
    texts = [
        BASE_RECORD,
        BASE_RECORD.replace("4.1", "inf"),
        BASE_RECORD.replace("4.1", "NaN"),
        BASE_RECORD.replace("4.1", "-999"),
        BASE_RECORD.replace("4.1", "abc"),
        BASE_RECORD.replace("4.1", "1d"),
        BASE_RECORD.replace("10.50", "inf"),
        "END",
        BASE_RECORD + "\r",
        "QX0103 A01 .00 1e2 -.5 +3. 1E-2",
        "QX0103 A01 12345678.5 1 2 3 4",
        "QX0103 A01 0.00005 1 2 3 4",
    ]
    rows = [("f", i, t) for i, t in enumerate(texts)]
    got = {r.line_no: r for r in profiles.fact_rows(lines_df(spark, rows)).collect()}
    assert got[0].temperature == 4.1 and got[0].profile_id == "ee38ae22a91a62ccd2c21c8b3bf37a98"
    assert got[0].profile_id == md5("QX0103_A01_10.5")
    for i in (1, 2, 4, 5):
        assert got[i].temperature is None
    assert got[3].temperature == -999.0
    assert got[6].pressure is None and got[6].profile_id == "8e3d366ec960608c55d4bb8bccb79038"
    assert got[7].cruise == "END" and got[7].station is None and got[7].observation_id is None
    assert got[7].profile_id == "1d5153d5ffa7b721166f395c75455882"
    assert got[8].density == 26.3 and got[8].profile_id == got[0].profile_id
    assert (got[9].pressure, got[9].temperature, got[9].salinity, got[9].potential_temp, got[9].density) == (
        0.0, 100.0, -0.5, 3.0, 0.01)
    assert got[9].profile_id == md5("QX0103_A01_0.0")
    assert got[10].profile_id == md5("QX0103_A01_12345678.5")
    assert got[11].profile_id == md5("QX0103_A01_0.00005")


def test_repeated_lines_are_kept(spark):
    rows = [("f", 1, BASE_RECORD), ("f", 1, BASE_RECORD), ("f", 2, BASE_RECORD)]
    facts = profiles.fact_profiles(lines_df(spark, rows)).collect()
    assert len(facts) == 3 and len({f.profile_id for f in facts}) == 1


def test_validator(spark):
    texts = ["RV0406 A12 A12 2004 11 3 6 25 39 15.6 N 141 30.3 E",
             "RV0406 A17 A17 2004 11 5 22 5 38 6.2500 41 0.0",
             BASE_RECORD, "END", "   "]
    rows = [("f", i, t) for i, t in enumerate(texts)]
    got = {r.line_no: r for r in L.validate_lines(lines_df(spark, rows)).collect()}
    assert set(got) == {0, 1, 2, 3}
    assert (got[0].has_cruise, got[0].has_station, got[0].has_pressure, got[0].valid) == (True, True, False, False)
    assert got[1].valid and got[2].valid
    assert not got[3].has_cruise and not got[3].valid


def test_parse_headers_fields(spark):
    rows = [("f", 1, "QX0103 A01 A02 2001 3 4 5 6 42 30.0N 144 45.0 E")]
    h = L.parse_headers(lines_df(spark, rows)).collect()[0]
    assert h._station == "A02" and h.lat_min is None and h.lat_dir == "144"
    assert h.lon_deg == 45.0 and h.lon_min is None and h.lon_dir is None
    assert h.year == 2001 and h.minute == 6
    shifted = L.shifted_headers(lines_df(spark, rows)).collect()[0]
    assert shifted.fields == 13 and shifted.lon_dir is None


def test_reading_range_flags(spark):
    from hydrocast.operators.profiles import FACT_COLUMNS
    from hydrocast.operators.quality import reading_range_flags

    # Made-up readings: a sentinel, a too-warm value, a negative pressure, a missing one.
    rows = [
        ("AB0001", "A01", 0.0, 12.0, 35.0, 12.0, 26.5, "AB0001_A01", "x"),
        ("AB0001", "A01", 10.0, -999.0, 35.0, 11.9, 26.6, "AB0001_A01", "y"),
        ("AB0001", "A01", -1.0, 45.0, None, 11.8, 26.7, "AB0001_A01", "z"),
        ("END", None, None, None, None, None, None, None, "w"),
    ]
    schema = ("cruise string, station string, pressure double, temperature double, salinity double, "
              "potential_temp double, density double, observation_id string, profile_id string")
    facts = spark.createDataFrame(rows, schema).select(*FACT_COLUMNS)
    got = {r.cruise: r.asDict() for r in reading_range_flags(facts).collect()}
    assert got["AB0001"]["records"] == 3
    assert got["AB0001"]["bad_temperature"] == 2
    assert got["AB0001"]["bad_pressure"] == 1
    assert got["AB0001"]["bad_salinity"] == 0
    assert got["AB0001"]["flagged_rows"] == 2
    assert got["END"]["flagged_rows"] == 0


def test_code_for_measurement_rows_is_short_enough_to_compile(spark, capsys):
    """Java only interprets methods of more than 8000 bytes."""
    lines = lines_df(spark, [("a.txt", 1, "AR1501 A14 410.00 6.0760 34.0956 6.0374 26.9568")])
    profiles.fact_profiles(lines).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000


def test_headers_and_unreadable_records_are_found_by_one_search(spark):
    header = "MM8394 A00 A00 1983 1 26 9 22 36 47.2 141 21.3"
    texts = [header, header + "\r", "", "  ", "MM8394 A00 10.00 1 2 3 4", "MM8394 A00 10.00 1 2 3 4 5", "a b c d e f g h"]
    found = quarantine.headers_and_unreadable_lines(lines_df(spark, [("f", i, t) for i, t in enumerate(texts)]))
    assert sorted((r.line_no, r.kind) for r in found.collect()) == [(0, "header"), (1, "header"), (5, "record"), (6, "record")]
    # Nothing else is searched for in lines that are left out: no search comes before the filter.
    assert found._jdf.queryExecution().optimizedPlan().toString().partition("Filter")[2].count("RLIKE") == 1


def test_pressure_order_needs_no_search_for_repeated_rows(spark):
    # Line 3 comes twice and counts once; line 4 has two versions of equal pressure.
    rows = [(1, 10.0, "a"), (2, 20.0, "b"), (3, 15.0, "c"), (3, 15.0, "c"), (4, 30.0, "d"), (4, 30.0, "e"), (5, None, "f")]
    records = spark.createDataFrame([("f", n, text, "MM8394", "A00", p) for n, p, text in rows],
                                    "file_name string, line_no long, line string, cruise string, station string, pressure double")
    found = quality.non_monotonic_pressure(records)
    assert [tuple(r) for r in found.collect()] == [("f", "MM8394_A00", 2)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("Aggregate") <= 2
