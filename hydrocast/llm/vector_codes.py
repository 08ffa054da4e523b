"""Compress vectors to short codes: one codebook entry for each of their parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.llm.storage import stored
from hydrocast.llm.vectors import is_finite_vector, matrix, of_common_length
from hydrocast.sources.tables import read_table


class Codebook:
    """Entries for one part of the vectors, each with a list of all entries sorted by distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.order = np.argsort(between, axis=1, kind="stable")
        self.apart = np.take_along_axis(between, self.order, axis=1)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of every row's nearest entry; of equally near ones, the first.

        Each row walks down the list of the best entry it knows. A better one makes it jump to the top
        of that entry's list; entries seen before are passed over. Nothing beyond twice the row's current
        distance can be as near, so the walk ends there. All rows of a batch walk side by side.
        """
        best = np.zeros(len(rows), np.int64)
        distance = ((rows - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(rows), len(self.entries)), bool)
        seen[:, 0] = True
        place = np.ones(len(rows), np.int64)
        walking = np.arange(len(rows))
        while True:
            walking = walking[place[walking] < len(self.entries)]
            walking = walking[self.apart[best[walking], place[walking]] <= 4 * distance[walking]]
            if not len(walking):
                return best, distance
            entry = self.order[best[walking], place[walking]]
            place[walking] += 1
            new = ~seen[walking, entry]
            at, entry = walking[new], entry[new]
            seen[at, entry] = True
            found = ((rows[at] - self.entries[entry]) ** 2).sum(axis=1)
            better = (found < distance[at]) | ((found == distance[at]) & (entry < best[at]))
            at = at[better]
            best[at], distance[at], place[at] = entry[better], found[better], 0


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """(part, row, component) of a column of whole-numbered vectors."""
    rows = matrix(column).astype(np.int64)
    return rows.reshape(len(rows), parts, -1).swapaxes(0, 1)


def _refined(vectors: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """Replace every entry by the mean, rounded down, of the parts nearest to it."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, width = books[0].entries.shape
        sums = np.zeros((len(books), size, width + 1), np.int64)
        for batch in batches:
            for total, book, rows in zip(sums, books, _parts(batch.column("vector"), len(books)), strict=True):
                np.add.at(total, book.nearest(rows)[0], np.column_stack([rows, np.ones(len(rows), np.int64)]))
        part, entry, place = np.indices(sums.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, place, sums.ravel())],
                                         ["part", "entry", "place", "total"])

    summed = vectors.select("vector").mapInArrow(totals, "part long, entry long, place long, total long").groupBy(
        "part", "entry", "place").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros((len(books), len(books[0].entries), books[0].entries.shape[1] + 1), np.int64)
    sums[summed["part"], summed["entry"], summed["place"]] = summed["total"]
    used = sums[..., -1:] > 0
    means = np.where(used, sums[..., :-1] // np.maximum(sums[..., -1:], 1), [book.entries for book in books])
    return [Codebook(entries) for entries in means]


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of rows (vec_id, embedding, label).

    A component x counts as the whole number floor(scale * x), and a vector is cut into ``parts`` equal
    parts. Each part has a codebook of its own. It starts as that part of the vectors with the smallest
    vec_ids; each round then moves every entry to the mean of the parts nearest to it. ``code`` names the
    nearest entry of each part in two hexadecimal digits, ``error`` is the squared distance to them and
    ``label_error`` its sum over all rows of the same label, null being one.

    Rows are left out if their vector is null, empty, holds a null or non-finite component, or is not as
    long as most. Repeated rows count and are coded as often as they occur. Fewer rows
    than entries give smaller codebooks. Components may be as large as 100,000. Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    usable = vectors.where(is_finite_vector(F.col("embedding"))).select("vec_id", "label", whole)
    usable = of_common_length(stored(usable, "whole-vectors"), "vector")
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    length = len(first[0].vector) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = np.array([row.vector for row in first] or [[0] * length], np.int64).reshape(-1, parts, length // parts)
    books = [Codebook(start[:, part]) for part in range(parts)]
    for _ in range(rounds):
        books = _refined(usable, books)
    text = ",".join(str(x) for book in books for x in book.entries.ravel())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{x:02x}" for x in range(256)])
        for batch in batches:
            code, error = np.full(len(batch), "", "U1"), np.zeros(len(batch), np.int64)
            for book, rows in zip(books, _parts(batch.column("vector"), parts), strict=True):
                entry, distance = book.nearest(rows)
                code, error = np.char.add(code, digits[entry]), error + distance
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()),
                                              pa.array(error)], ["vec_id", "label", "code", "error"])

    kind = usable.schema["label"].dataType.simpleString()
    coded = stored(usable.mapInArrow(encode, f"vec_id long, label {kind}, code string, error long"), "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code every embedding in eight bytes, with the error that this costs."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))
