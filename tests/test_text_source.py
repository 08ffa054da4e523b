"""Raw text files read back as numbered lines equal the stored lines table."""

import os
import tempfile
from random import Random

from hydrocast.operators import observations
from hydrocast.sources import tables
from hydrocast.sources.text_files import list_text_files, read_text_files, read_text_lines


def test_text_files_round_trip(spark, data_root):
    survey = os.path.join(data_root, "sf0.001")
    stored = tables.ctd_lines(spark, survey).distinct()
    rows = sorted(tuple(r) for r in stored.collect())
    folder = tempfile.mkdtemp(prefix="text-")
    by_file = {}
    for name, no, line in rows:
        by_file.setdefault(name, []).append((no, line))
    names = {}
    for i, (name, lines) in enumerate(sorted(by_file.items())):
        numbers = [n for n, _ in lines]
        assert numbers == list(range(1, len(lines) + 1)), name
        path = os.path.join(folder, f"file{i:03d}.txt")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in lines))
        names["file:" + path] = name
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, folder)
        back = sorted((names[r.file_name], r.line_no, r.line) for r in got.collect())
        assert back == rows
        assert got.rdd.getNumPartitions() > 1
        # Casts built from the text files equal casts built from the table.
        renamed = spark.createDataFrame(back, stored.schema)
        assert sorted(observations.dim_observations(renamed).collect()) == sorted(
            observations.dim_observations(stored).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_names_below_the_delivery_folder(spark, tmp_path):
    names = ["ctd/2003/QB0312/QB0312_L1.txt", "ctd/2003/QB0312/QB0312_L1 copy.txt", "ctd/2004/a+b/é %20.txt"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"{name}\nsecond")
    for base in (str(tmp_path), f"file://{tmp_path}/"):
        got = read_text_lines(spark, f"{tmp_path}/ctd/*/*", base=base).collect()
        assert sorted((r.file_name, r.line_no, r.line) for r in got) == sorted(
            row for n in names for row in ((n, 1, n), (n, 2, "second")))


def test_every_line_end_is_found_however_files_are_split(spark, tmp_path):
    # Made-up texts in which every kind of line end meets every other, with and without one at the end.
    ends = ["\n", "\r\n", "\r", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x85", " ", " "]
    random = Random(5)
    texts = ["", "\n", "\r", "\x0b", "﻿", "﻿one\n", "﻿one", "﻿﻿one\x0c", "one\r\r\n\n\r", "one\x0c\r\ntwo\x0c\n"]
    texts += [f"one{a}{b}" for a in ends for b in ends]
    texts += ["".join(random.choice([*ends, "é1 ", "日本", "\t", "x"]) for _ in range(random.randint(1, 60))) for _ in range(60)]
    names = [f"in box/{i % 3}/a+b %20 [{i}] é.txt" for i in range(len(texts))]
    for name, text in zip(names, texts, strict=True):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    expected = {(name, no, line) for name, text in zip(names, texts, strict=True)
                for no, line in enumerate(text.removeprefix("﻿").splitlines(), 1)}
    for split in ("128m", "7"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            got = [tuple(r) for r in read_text_files(spark, str(tmp_path)).collect()]
            some = [tuple(r) for r in read_text_files(spark, f"file://{tmp_path}/", names[::20]).collect()]
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert len(got) == len(expected) and set(got) == expected
        assert sorted(some) == sorted(x for x in expected if x[0] in names[::20])
    assert sorted(r.file_name for r in list_text_files(spark, str(tmp_path)).collect()) == sorted(names[1:])
