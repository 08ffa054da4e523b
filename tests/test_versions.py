"""Loads from text files and the history of a stored dataset."""

from collections import Counter

import pytest

from conftest import lines_df
from hydrocast.plans.load import LOAD_TABLES, LoadCheckError, load_dataset
from hydrocast.plans.text_load import load_text_files
from hydrocast.plans.versions import dataset_versions, read_dataset, rollback_dataset
from hydrocast.sources.text_files import read_text_files

CATALOG = "station_id string, lat_deg long, lat_min double, lon_deg long, lon_min double, depth long"
STATIONS = [("A01", 41, 10.5, 140, 3.0, 900), ("A02", 42, float("nan"), 141, 3.0, None)]
HEADER = "AB1234 {station} {station} 1999 {month} {day} 10 30 41 10.5 N 140 3.0 E"
RECORD = "AB1234 {station} {pressure} 5.0 34.1 4.9 27.0"


def header(station="A01", month=5, day=3):
    return HEADER.format(station=station, month=month, day=day)


def record(station="A01", pressure="10.00"):
    return RECORD.format(station=station, pressure=pressure)


# Made-up files: c has an impossible date until b supplies an earlier header, and a spoils A02's date.
FILES = {
    "in/c.txt": "\n".join([header(month=2, day=30), record(), record(), header("A02"), record("A02") + " 1 2"]),
    "in/b.txt": "\r\n".join([header(), record(pressure="20.00"), "", "END"]),
    "in/a.txt": "\r".join([header("A02", 2, 31), record("A02"), header("A03") + " x y", ""]),
    "in/d.txt": "",
}


def contents(tables):
    """Rows of every table, without the stamps of the load."""
    return {name: Counter(tuple(r) for r in df.drop("_row_id", "_load_id").collect()) for name, df in tables.items()}


@pytest.mark.parametrize("rounds", [["cbad"], ["c", "b", "a", "d"], ["d", "a", "cb"]])
def test_files_loaded_in_rounds_equal_a_full_load(spark, tmp_path, rounds):
    folder, root, full = tmp_path / "files", str(tmp_path / "rounds"), str(tmp_path / "full")
    catalog = spark.createDataFrame(STATIONS, CATALOG)
    (folder / "in").mkdir(parents=True)
    for names in rounds:
        for name in names:
            (folder / f"in/{name}.txt").write_bytes(FILES[f"in/{name}.txt"].encode())
        counts = {r.table_name: r.row_count for r in load_text_files(spark, str(folder), catalog, root).collect()}
    load_dataset(spark, read_text_files(spark, str(folder)), catalog, full)
    stored = read_dataset(spark, root)
    assert contents(stored) == contents(read_dataset(spark, full))
    assert counts == {name: df.count() for name, df in stored.items()}
    assert counts["quarantine"] == 4 and counts["dim_observations"] == 1
    ids = [r[0] for name in LOAD_TABLES for r in stored[name].select("_row_id").collect()]
    assert len(ids) == len(set(ids))
    versions = dataset_versions(spark, root).count()
    load_text_files(spark, str(folder), catalog, root)
    assert dataset_versions(spark, root).count() == versions


def test_a_failed_load_leaves_its_files_to_the_next(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/c.txt").write_text(FILES["in/c.txt"])
    folder, root, catalog = str(tmp_path / "files"), str(tmp_path / "data"), spark.createDataFrame(STATIONS, CATALOG)
    with pytest.raises(LoadCheckError):
        load_text_files(spark, folder, catalog.union(catalog), root)
    assert dataset_versions(spark, root).count() == 0
    loaded = {r.table_name: r.row_count for r in load_text_files(spark, folder, catalog, root).collect()}
    assert loaded["fact_profiles"] == 2


def test_versions_are_listed_and_restored(spark, tmp_path):
    root, catalog = str(tmp_path / "data"), spark.createDataFrame(STATIONS, CATALOG)
    one = [("a", 1, header()), ("a", 2, record())]
    two = [*one, ("b", 1, header("A02")), ("b", 2, record("A02")), ("b", 3, record("A02") + " 1 2")]
    load_dataset(spark, lines_df(spark, one), catalog, root)
    first = {name: sorted(df.collect(), key=str) for name, df in read_dataset(spark, root).items()}
    load_dataset(spark, lines_df(spark, two), catalog, root)
    second = {name: sorted(df.collect(), key=str) for name, df in read_dataset(spark, root).items()}
    with pytest.raises(LoadCheckError):
        load_dataset(spark, lines_df(spark, two), catalog.union(catalog), root)

    def listed():
        return {(r.version, r.table_name): (r.load_id, r.row_count) for r in dataset_versions(spark, root).collect()}

    before = listed()
    assert {key: n for key, (_, n) in before.items()} == {
        **{(1, name): len(rows) for name, rows in first.items()}, **{(2, name): len(rows) for name, rows in second.items()}}
    for version, rows in ((1, first), (2, second)):
        assert {load_id for (v, _), (load_id, _) in before.items() if v == version} == {rows["dim_stations"][0]["_load_id"]}

    for unknown in (0, 3):
        with pytest.raises(ValueError):
            rollback_dataset(spark, root, unknown)
    moved = {r.table_name: (r.rows_before, r.rows_after) for r in rollback_dataset(spark, root, 1).collect()}
    assert moved == {name: (len(second[name]), len(first[name])) for name in LOAD_TABLES}
    assert {name: sorted(df.collect(), key=str) for name, df in read_dataset(spark, root).items()} == first
    rollback_dataset(spark, root, 2)
    assert {name: sorted(df.collect(), key=str) for name, df in read_dataset(spark, root).items()} == second
    assert listed() == before
