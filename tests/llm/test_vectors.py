"""Vector jobs against direct computations over all rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrocast.llm.hard_negatives import hard_negatives
from hydrocast.llm.vector_codes import compress_vectors
from hydrocast.llm.vector_duplicates import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def made_vectors(n=400, length=16, labels=3, seed=1):
    """Clustered random vectors, made up for the test: near copies, exact copies and ties among them."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(12, length))
    rows = centres[random.integers(0, 12, n)] + random.normal(size=(n, length)) * random.choice([0.02, 0.3, 1], (n, 1))
    rows[n // 2 : n // 2 + 40] = rows[0]
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    return [(i, [float(x) for x in np.float32(row)], int(random.integers(labels)), "x") for i, row in enumerate(rows)]


#: Rows that no vector job can use.
ODD = [(9001, None, 1, None), (9002, [], 1, None), (9003, [1.0] * 15 + [None], 1, None),
       (9004, [1.0] * 15 + [float("nan")], 1, None), (9005, [float("inf")] * 16, 1, None)]


def brute_hard_negatives(rows, every):
    found = set()
    whole = {i: [int(np.floor(256 * np.float64(np.float32(x)))) for x in v] for i, v, _, _ in rows}
    labels = {i: label for i, _, label, _ in rows}
    for anchor in (i for i in whole if i % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[anchor], v, strict=True)), i) for i, v in whole.items() if i != anchor)
        for p, positive in [x for x in scored if labels[x[1]] == labels[anchor]][:5]:
            fit = [(n, i) for n, i in scored if labels[i] != labels[anchor] and -50 * p <= -100 * n <= -95 * p]
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit[:3], 1)}
    return found


@pytest.mark.parametrize("leaf_rows", [8, 64, 8192])
def test_hard_negatives_equal_a_full_search(spark, leaf_rows):
    rows = made_vectors()
    table = spark.createDataFrame(rows + ODD + [(9006, rows[0][1], None, None)], SCHEMA)
    found = [tuple(x) for x in hard_negatives(table, F.col("vec_id") % 10 == 0, leaf_rows=leaf_rows).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_hard_negatives(rows, 10)


def test_hard_negatives_of_few_or_repeated_rows(spark):
    table = spark.createDataFrame(ODD, SCHEMA)
    assert hard_negatives(table, F.lit(True)).count() == 0
    rows = made_vectors(n=100)
    once = spark.createDataFrame(rows, SCHEMA)
    expected = set(map(tuple, hard_negatives(once, F.col("vec_id") < 9).collect()))
    assert set(map(tuple, hard_negatives(once.union(once), F.col("vec_id") < 9).collect())) == expected != set()


def brute_codes(rows, parts=8, size=16):
    """Codes by trying every entry for every part, in Python's whole numbers."""
    whole = sorted((i, [int(np.floor(4096 * np.float64(np.float32(x)))) for x in v], label) for i, v, label, _ in rows)
    width = len(whole[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in whole]
    books = [[row[p] for row in cut[:size]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            mine = [[] for _ in book]
            for row in cut:
                mine[nearest(row[p], book)[1]].append(row[p])
            books[p] = [[sum(x) // len(x) for x in zip(*of, strict=True)] if of else old for of, old in zip(mine, book, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = [(i, [nearest(part, book) for part, book in zip(row, books, strict=True)], label)
             for (i, _, label), row in zip(whole, cut, strict=True)]
    by_label = {}
    for _, found, label in coded:
        by_label[label] = by_label.get(label, 0) + sum(d for d, _ in found)
    return {(i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), by_label[label], digest) for i, found, label in coded}


def test_codes_equal_trying_every_entry(spark):
    rows = made_vectors(n=300)
    rows[5] = (*rows[5][:2], None, None)
    rows[6] = (*rows[6][:2], None, None)
    table = spark.createDataFrame(rows + ODD, SCHEMA)
    found = list(map(tuple, compress_vectors(table).collect()))
    assert len(found) == len(rows)
    assert set(found) == brute_codes(rows)


def test_codes_of_few_or_no_rows(spark):
    rows = made_vectors(n=3)
    assert set(map(tuple, compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect())) == brute_codes(rows)
    assert compress_vectors(spark.createDataFrame(ODD, SCHEMA)).count() == 0
    twice = compress_vectors(spark.createDataFrame(rows + rows, SCHEMA))
    assert twice.count() == 6


def brute_groups(rows, least=0.93):
    """Links and components from the cosine of every pair."""
    units = np.array([np.array(v, np.float32) for _, v, _, _ in rows], np.float64)
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([label for *_, label, _ in rows])
    linked = (units @ units.T >= least) & (labels[:, None] == labels)
    component = np.arange(len(rows))
    while True:
        lower = np.where(linked, component, len(rows)).min(axis=1)
        if (lower == component).all():
            break
        component = lower
    ids = [row[0] for row in rows]
    return {(ids[i], int(linked[i].sum()) - 1, ids[component[i]], bool(component[i] == i)) for i in range(len(rows))}


@pytest.mark.parametrize("spread", [0.05, 0.2, 0.35])
def test_vector_groups_equal_comparing_all_pairs(spark, spread):
    # Made-up groups: tight ones, ones about as wide as the linking angle, and single vectors.
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 16))
    noise = random.normal(size=(900, 16)) * np.where(np.arange(900) % 3, spread, 3)[:, None]
    units = centres[random.integers(0, 6, 900)] + noise
    rows = [(i + 5, [float(x) for x in np.float32(v)], int(i % 7 == 0), "x") for i, v in enumerate(units)]
    rows += [(i + 2000, rows[1][1], rows[1][2], None) for i in range(50)]
    unlinked = ODD + [(9006, rows[0][1], None, None), (9007, [0.0] * 16, 1, None), (9008, [1.0] * 3, 1, None)]
    found = list(map(tuple, near_duplicate_vectors(spark.createDataFrame(rows + unlinked, SCHEMA)).collect()))
    assert len(found) == len(rows) + len(unlinked)
    assert set(found) == brute_groups(rows) | {(i, 0, i, True) for i, *_ in unlinked}


def test_vector_groups_of_no_or_repeated_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = made_vectors(n=60)
    assert set(map(tuple, near_duplicate_vectors(spark.createDataFrame(rows + rows, SCHEMA)).collect())) == brute_groups(rows)
