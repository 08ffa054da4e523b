"""Clean casts and readings against plain-Python versions that go through the lines one by one."""

import math
import os
import re
from collections import defaultdict

import pytest

import brute
from conftest import lines_df
from hydrocast import jobs
from hydrocast.operators import cleaning, cruises
from hydrocast.sources import tables

HEADER = "{cruise} {station} {station} 2001 5 {day} 4 9 {lat} 143 30.0 E"
DAMAGED = re.compile(
    r"\s*([A-Za-z]{2}\d{4})\s+(\S+)\s+(\S+)\s+(\d{4})\s+([01]?\d)\s+([0-3]?\d)\s+([0-2]?\d)\s+([0-6]?\d)"
    r"\s+([01]?[0-8]?\d)\s+([0-6]?\d\.\d+)\s*[^\W\d_]?\s+([01]?[0-8]?\d)\s+([0-6]?\d\.\d+)")


def same(got, expected):
    def key(row):
        return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]

    got, expected = sorted(map(tuple, got), key=key), sorted(map(tuple, expected), key=key)
    assert len(got) == len(expected)
    for one, other in zip(got, expected, strict=True):
        assert one == pytest.approx(other, abs=1e-9) if all(isinstance(v, float) for v in one) else all(
            math.isclose(a, b, abs_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b
            for a, b in zip(one, other, strict=True)), (one, other)


def grouped(rows, damaged=None):
    """Header and record lines by file and cast key, in order: (line_no, header fields or None, record)."""
    groups = defaultdict(list)
    for f, n, line in sorted(set(rows), key=lambda r: (r[0], r[1], r[2].encode())):
        header = damaged(line) if damaged else (brute.split_header(line)[1] if brute.kind(line) == "header" else None)
        if header:
            groups[f, f"{header['cruise']}_{header['station']}"].append((n, header, None))
        elif brute.kind(line) != "blank":
            _, record, many = brute.split_record(line)
            if not many and record["observation_id"]:
                groups[f, record["observation_id"]].append((n, None, record))
    return groups


def with_headers(group):
    """(header entry, its records) of one group, as the casts share its records out."""
    headers, runs = [e for e in group if e[1]], []
    last, fresh = None, True
    for entry in group:
        if entry[1]:
            fresh, last = True, None
            seen = headers.index(entry) + 1
            continue
        p = entry[2]["pressure"]
        p = p if p is not None and p > -900 else None
        if fresh or (p is not None and last is not None and last - p > 5):
            before = [h for h in headers if group.index(h) < group.index(entry)]
            runs.append((len(before), []))
        fresh, last = False, p if p is not None else last
        runs[-1][1].append(entry[2])
    out = [(h, []) for h in headers]
    for i, (before, records) in enumerate(runs):
        at = i if len(runs) == len(headers) else before - 1
        if at >= 0:
            out[at][1].extend(records)
    return out


def flags(group):
    """{(id of record, kind of reading): flag}."""
    out, records = {}, [e[2] for e in group if e[2]]
    for name, (low, high, shallow, deep) in {"temperature": (-2.5, 40, 6, 2), "salinity": (0, 42, 0.9, 0.3)}.items():
        fine = [r[name] is not None and low <= r[name] <= high for r in records]
        good = [i for i, ok in enumerate(fine) if ok]
        for i, r in enumerate(records):
            flag = 9 if r[name] is None else 1 if fine[i] else 4
            place = good.index(i) if fine[i] else None
            if place and place + 1 < len(good):
                a, b = records[good[place - 1]][name], records[good[place + 1]][name]
                limit = deep if (r["pressure"] or 0) >= 500 else shallow
                if abs(r[name] - (a + b) / 2) - abs((a - b) / 2) > limit:
                    flag = 4
            out[id(r), name] = flag
    return out


def damaged_header(known):
    def read(line):
        m = DAMAGED.match(line)
        if not m or not all(re.fullmatch(r"A[0-2]\d", m[i]) or m[i] in known for i in (2, 3)):
            return None
        numbers = [int(m[i]) for i in range(4, 9)]
        lat, lon = int(m[9]) + float(m[10]) / 60, int(m[11]) + float(m[12]) / 60
        place = known.get(m[2])
        if place and (abs(lat - place[0]) > 1 or abs(lon - place[1]) > 1):
            lat, lon = place
        return {"cruise": m[1].upper(), "station": m[2], "at": brute.cast_time(*numbers), "lat": lat, "lon": lon}
    return read


def read_rows(spark, folder):
    return [tuple(r) for r in tables.ctd_lines(spark, folder).select("file_name", "line_no", "line").collect()]


def known_stations(spark, folder):
    return {r.station_id: (r.lat_deg + r.lat_min / 60, r.lon_deg + r.lon_min / 60)
            for r in tables.station_catalog(spark, folder).collect() if None not in tuple(r)[1:5]}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such table folder")
    return path


def test_separate_casts_equal_a_walk_through_the_lines(spark, folder):
    expected = []
    for (f, key), group in grouped(read_rows(spark, folder)).items():
        for (n, h, _), records in with_headers(group):
            depths = [r["pressure"] for r in records if r["pressure"] is not None and r["pressure"] > -900]
            expected.append((f, n, key, brute.cast_time(*(h[c] for c in ("year", "month", "day", "hour", "minute"))),
                             brute.coordinate(h["lat_deg"], h["lat_min"], h["lat_dir"] == "N"),
                             brute.coordinate(h["lon_deg"], h["lon_min"], h["lon_dir"] == "E"),
                             len(records), max(depths, default=None)))
    same(jobs.separate_casts(spark, folder).collect(), expected)


def test_flags_equal_a_walk_through_the_lines(spark, folder):
    expected = []
    for (f, key), group in grouped(read_rows(spark, folder)).items():
        flag = flags(group)
        expected += [(f, n, key, r["pressure"], r["temperature"], r["salinity"], flag[id(r), "temperature"], flag[id(r), "salinity"])
                     for n, _, r in group if r]
    same(jobs.flag_bad_readings(spark, folder).collect(), expected)


def test_repaired_casts_equal_a_walk_through_the_lines(spark, folder):
    rows, read = read_rows(spark, folder), damaged_header(known_stations(spark, folder))
    dims, expected = brute.build(rows)["dims"], {}
    for _, _, line in sorted(rows):
        h = read(line)
        if h and h["at"]:
            key = f"{h['cruise']}_{h['station']}"
            old = dims.get(key)
            close = old and old["observed_at"] == h["at"] and all(
                old[c] is not None and abs(old[c] - h[s]) <= 1e-6 for c, s in (("latitude", "lat"), ("longitude", "lon")))
            expected.setdefault(key, (key, h["station"], h["at"], h["lat"], h["lon"],
                                      "recovered" if not old else "same" if close else "corrected"))
    got = jobs.repaired_casts(spark, folder).collect()
    same(got, expected.values())
    assert {r.change for r in got} >= {"same"}


def test_clean_profiles_equal_a_walk_through_the_lines(spark, folder):
    gone = {r.supersedes for r in tables.file_deliveries(spark, folder).collect()}
    rows = [r for r in read_rows(spark, folder) if r[0] not in gone]
    expected = []
    for (f, key), group in grouped(rows, damaged_header(known_stations(spark, folder))).items():
        flag = flags(group)
        for (n, h, _), records in with_headers(group):
            levels = defaultdict(lambda: ([], []))
            for r in records:
                for values, name in zip(levels[r["pressure"]], ("temperature", "salinity"), strict=True):
                    values += [r[name]] if flag[id(r), name] == 1 else []
            expected += [(f, n, key, h["station"], h["at"], h["lat"], h["lon"], p, *(sum(v) / len(v) if v else None for v in both))
                         for p, both in levels.items() if h["at"] and p is not None and 0 <= p <= 12000 and any(both)]
    same(jobs.analysis_ready_profiles(spark, folder).collect(), expected)


def test_runs_follow_headers_that_all_stand_on_top(spark):
    # Made-up casts: two headers, then two ways down; a third file has one way down for two headers.
    top = [HEADER.format(cruise="AB1234", station="A01", day=d, lat="35 6.4 N") for d in (1, 2)]
    down = [f"AB1234 A01 {p} 10.0 34.0" for p in ("1.00", "9.00", "4.00", "NA", "30.00")]
    again = [f"AB1234 A01 {p} 10.0 34.0" for p in ("2.00", "40.00")]
    texts = {"two": [*top, *down, *again], "one": [*top, *down], "none": down}
    rows = [(name, i, line) for name, text in texts.items() for i, line in enumerate(text, 1)]
    got = cleaning.separate_casts(lines_df(spark, rows + rows[:3])).select("file_name", "line_no", "records", "max_pressure")
    same(got.collect(), [("two", 1, 5, 30.0), ("two", 2, 2, 40.0), ("one", 1, 0, None), ("one", 2, 5, 30.0)])
    assert cleaning.separate_casts(lines_df(spark, [])).count() == 0


def test_front_lies_where_the_temperature_passes_five_degrees(spark):
    # Made-up casts from north to south: 3, 7 and 4 degrees, the last one much later.
    at = ["2001-05-01 00:00:00", "2001-05-02 00:00:00", "2001-06-02 00:00:00"]
    casts = [(f"AB1234_A0{i}", f"A0{i}", at[i], 42.0 - i, 143.0 + i, t) for i, t in enumerate((3.0, 7.0, 4.0))]
    dims = spark.createDataFrame([c[:5] for c in casts], "observation_id string, station_id string, at string, latitude double, longitude double")
    dims = dims.selectExpr("observation_id", "station_id", "cast(at as timestamp_ntz) observed_at", "latitude", "longitude")
    facts = spark.createDataFrame([(c[0], p, c[5] + d) for c in casts for p, d in ((50.0, 1.0), (150.0, -1.0))],
                                  "observation_id string, pressure double, temperature double")
    (row,) = cruises.front_crossings(dims, facts).collect()
    assert (row.north_id, row.south_id, row.latitude, row.longitude, row.cold_side) == ("AB1234_A00", "AB1234_A01", 41.5, 143.5, "north")
    assert str(row.observed_at) == at[0]
