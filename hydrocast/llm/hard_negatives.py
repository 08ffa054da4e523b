"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its own kind."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.llm.hashing import mix
from hydrocast.llm.hyperplane_tree import HyperplaneTree
from hydrocast.llm.storage import stored
from hydrocast.llm.vectors import is_finite_vector, matrix, of_common_length

#: The tree's split points come from at most this many rows; every row is indexed.
SAMPLE_ROWS = 16_384
_VISIT = "array<struct<key:long,low:double,high:double>>"
_ROW = f"block long, id long, label long, vector array<double>, windows {_VISIT}"
_AT_ONCE = 256


class VectorIndex:
    """Rows (id, label, vector), dealt to blocks by the leaves of a tree."""

    def __init__(self, rows: DataFrame, leaf_rows: int):
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
        count = rows.count()
        points = np.array(sample.tolist() or np.empty((0, 1)), np.float64)
        tree = HyperplaneTree(points, leaf_rows * len(points) // max(count, 1))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("leaf", pa.array(tree.place(matrix(batch.column("vector")))))

        def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.array(tree.bounds(matrix(batch.column("vector"))), np.float64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x.astype(np.int64)) for x in found.T[:3]), *(pa.array(x) for x in found.T[3:])],
                    ["node", "point", "child", "low", "high"])

        placed = stored(rows.select("id", "label", "vector").mapInArrow(
            place, "id long, label long, vector array<double>, leaf long"), "leaves")
        ranges = placed.select("vector").mapInArrow(bounds, "node long, point long, child long, low double, high double")
        for row in ranges.groupBy("node", "point", "child").agg(F.min("low"), F.max("high")).collect():
            tree.widen(*row)
        sizes = dict(placed.groupBy("leaf").count().collect())
        # A leaf of many rows, such as copies of one vector, is dealt to several blocks.
        self.blocks = {leaf: -(-size // (2 * leaf_rows)) for leaf, size in sizes.items()}
        self.most = max(self.blocks.values(), default=1)
        self.tree, blocks, most = tree, self.blocks, self.most

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = batch.column("leaf").to_numpy()
                chance = mix(batch.column("id").to_numpy().astype(np.uint64)) >> np.uint64(1)
                parts = np.array([blocks[x] for x in leaf], np.int64)
                yield batch.append_column("block", pa.array(leaf * most + chance.astype(np.int64) % parts))

        self.rows = placed.mapInArrow(deal, "id long, label long, vector array<double>, leaf long, block long")

    def best(self, queries: DataFrame, k: int, same_label: bool, home_only: bool = False) -> DataFrame:
        """(id, key, rank, found, score): the k rows of highest score in every window of every query.

        ``queries`` has id, label, vector and windows (key, low, high) of scores, ends included. Found rows
        have the query's label or, if not ``same_label``, another one, and never its id. With ``home_only``,
        a query sees no more than the leaf that it would be in itself.
        """
        tree, blocks, most = self.tree, self.blocks, self.most

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors, windows = matrix(batch.column("vector")), batch.column("windows").to_pylist()
                if home_only:
                    leaves = [[leaf] for leaf in tree.place(vectors)]
                else:
                    leaves = [tree.leaves_within(v, *np.array([(w["low"], w["high"]) for w in ws]).reshape(-1, 2).T)
                              for v, ws in zip(vectors, windows, strict=True)]
                sent = [(i, leaf * most + block) for i, mine in enumerate(leaves)
                        for leaf in mine for block in range(blocks.get(leaf, 0))]
                at, block = np.array(sent, np.int64).reshape(-1, 2).T
                for some in range(0, len(at), 4096):
                    part = pa.array(at[some : some + 4096])
                    yield pa.RecordBatch.from_arrays([pa.array(block[some : some + 4096]), *(
                        batch.column(name).take(part) for name in ("id", "label", "vector", "windows"))],
                        ["block", "id", "label", "vector", "windows"])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, held = None, []
            for batch in batches:
                block = batch.column("block").to_numpy()
                is_query = batch.column("windows").is_valid().to_numpy(zero_copy_only=False)
                cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(is_query.astype(int)) != 0)) + 1
                for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                    if start == end:
                        continue
                    if block[start] != current:
                        current, held = block[start], []
                    part = batch.slice(start, end - start)
                    rows = (part.column("id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("vector")))
                    if not is_query[start]:
                        held.append(rows)
                    elif held:
                        held = [tuple(np.concatenate(x) for x in zip(*held, strict=True))]
                        windows = part.column("windows").to_pylist()
                        for some in range(0, len(windows), _AT_ONCE):
                            yield _best_of_block(*(x[some : some + _AT_ONCE] for x in rows),
                                                 windows[some : some + _AT_ONCE], *held[0], k, same_label)

        visits = queries.select("id", "label", "vector", "windows").mapInArrow(visit, _ROW)
        both = self.rows.select("block", "id", "label", "vector", F.lit(None).cast(_VISIT).alias("windows")).union(visits)
        found = both.repartition("block").sortWithinPartitions("block", F.col("windows").isNotNull()).mapInArrow(
            search, "id long, key long, found long, score double")
        order = Window.partitionBy("id", "key").orderBy(F.desc("score"), "found")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _best_of_block(ids, labels, vectors, windows, row_ids, row_labels, rows, k, same_label) -> pa.RecordBatch:
    """The k best rows of a block in every window of some queries."""
    scores = vectors @ rows.T
    fits = ((labels[:, None] == row_labels) == same_label) & (ids[:, None] != row_ids)
    fits &= scores >= np.array([min((w["low"] for w in ws), default=np.inf) for ws in windows])[:, None]
    found = []
    for query, mine in enumerate(windows):
        at = np.flatnonzero(fits[query])
        at = at[np.lexsort((row_ids[at], -scores[query, at]))]
        falling = -scores[query, at]
        for window in mine:
            first = np.searchsorted(falling, -window["high"])
            some = at[first : min(first + k, np.searchsorted(falling, -window["low"], side="right"))]
            found.append((np.full(len(some), ids[query]), np.full(len(some), window["key"]), row_ids[some], scores[query, some]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.array([])] * 4
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                                      ["id", "key", "found", "score"])


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, scale: int = 256,
                   least_percent: int = 50, most_percent: int = 95, leaf_rows: int = 8192) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, embedding, label).

    A component x counts as the whole number floor(scale * x); a score is the inner product with the
    anchor. An anchor's positives are the best rows of its own label. For each of them, the negatives
    are the best rows of other labels that score ``least_percent`` to ``most_percent`` of the positive.
    Equal scores are ordered by vec_id. Anchors without positives and positives without negatives give
    no row.

    All rows are indexed in a tree, and each search goes twice: first to the anchor's own leaf, which
    shows how good a row must be at least, then to every leaf that can hold such a row. Results are
    exact as long as scores stay below 2**53.

    Rows with a null vec_id, label or vector, or with a null or non-finite component, take no part, nor do
    vectors of another length than most. Of several rows with one vec_id, the one with the smallest label,
    then vector, takes part. Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(is_finite_vector(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    usable = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("x"))
    usable = stored(usable.select(F.col("vec_id").cast("long").alias("id"), "x.label", "x.vector"), "whole-vectors")
    usable = of_common_length(usable, "vector")
    index = VectorIndex(usable, leaf_rows)

    def searched(queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        near = index.best(queries, k, same_label, home_only=True).where(F.col("rank") == k).groupBy("id").agg(
            F.map_from_entries(F.collect_list(F.struct("key", "score"))).alias("reached"))
        raised = F.transform("windows", lambda w: F.struct(
            w["key"].alias("key"), F.greatest(w["low"], F.try_element_at("reached", w["key"])).alias("low"), w["high"].alias("high")))
        return stored(index.best(queries.join(near, "id", "left").withColumn("windows", raised), k, same_label), "found")

    everything = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(float("-inf")).alias("low"),
                                  F.lit(float("inf")).alias("high")))
    anchors = stored(usable.withColumnRenamed("id", "vec_id").where(is_anchor).withColumnRenamed("vec_id", "id"), "anchors")
    own = searched(anchors.withColumn("windows", everything), positives, same_label=True).select(
        "id", F.col("found").alias("key"), F.col("score").alias("positive_score"))
    window = F.struct("key", F.ceil(F.col("positive_score") * least_percent / 100).cast("double").alias("low"),
                      F.floor(F.col("positive_score") * most_percent / 100).cast("double").alias("high"))
    windows = own.groupBy("id").agg(F.collect_list(window).alias("windows"))
    others = searched(anchors.join(windows, "id"), negatives, same_label=False)
    return others.join(own, ["id", "key"]).select(
        F.col("id").alias("anchor_id"), F.col("key").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("found").alias("negative_id"), F.col("positive_score").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"))
