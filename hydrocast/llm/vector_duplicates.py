"""Group near-duplicate vectors of equal labels by refining a graph of neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrocast.llm.components import connected_components
from hydrocast.llm.storage import stored
from hydrocast.llm.vectors import is_finite_vector, lists, matrix, of_common_length
from hydrocast.sources.tables import read_table

#: Rows that lie together in an order and are compared with each other.
SLICE = 1024
#: Orders of which each search for neighbours starts with so many.
ORDERS = 4
#: Length of a neighbour list that is not saturated with links.
NEAREST = 10
#: Balls whose links are looked up among all rows, to measure how many the graph has found.
AUDITED = 2048
LEAST_RECALL = 0.99
#: Rows that are worth merging, and rows of a merged ball that are compared at once.
LEAST_BALL = 8
CHUNK = 128
#: Angles are compared with this slack where rounding could matter; such cases are decided by the vectors.
_SLACK = 1e-6
_BALL = "label long, vector {kind}, radius double, size long"
_PAIR = "a long, b long, angle double, relation long"


def _units(vectors: pa.Array) -> np.ndarray:
    rows = matrix(vectors)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _relations(cosines: np.ndarray, radii: np.ndarray, least: float) -> np.ndarray:
    """2: every member of one ball is linked with every one of the other; 1: some may be; 0: none is.

    ``radii`` holds the sums of both radii; a single vector is a ball of radius 0.
    """
    angles, limit = _angles(cosines), np.arccos(least)
    linked = np.where(radii == 0, cosines >= least, angles + radii <= limit - _SLACK)
    return 2 * linked + (~linked & (radii > 0) & (angles - radii <= limit + _SLACK))


def _in_orders(balls: DataFrame, seed: int, orders: int) -> DataFrame:
    """Sort copies of the balls by the sides of random planes they lie on, so that near ones meet."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch.column("vector"))
            for order in range(seed, seed + orders):
                planes = np.random.default_rng(order).normal(size=(units.shape[1], 62))
                code = (units @ planes > 0) @ (1 << np.arange(62)[::-1])
                yield batch.append_column("ordering", pa.array(np.full(len(batch), order))).append_column("code", pa.array(code))

    kind = balls.schema["vector"].dataType.simpleString()
    place = ["ordering", "label", "code", "id"]
    return balls.mapInArrow(coded, f"id long, {_BALL.format(kind=kind)}, ordering long, code long").repartitionByRange(
        *place).sortWithinPartitions(*place).select(balls.columns)


def _merge_slice(part: pa.RecordBatch, least: float) -> pa.RecordBatch:
    """Merge balls whose members are all linked with each other; the others stay as they are.

    Returns every id with the id of its ball, and at the ball's smallest id what it is like.
    """
    ids, labels, radius, size = (part.column(name).to_numpy() for name in ("id", "label", "radius", "size"))
    units, vectors = _units(part.column("vector")), matrix(part.column("vector"))
    ball, radius, size, is_first = ids.copy(), radius.copy(), size.copy(), np.ones(len(ids), bool)
    half = np.arccos(least) / 2 - _SLACK
    near = ((_angles(units @ units.T) + radius <= 2 * half) & (labels[:, None] == labels)).astype(np.float32)
    free, untried = np.ones(len(ids), bool), np.ones(len(ids), bool)
    while True:
        weight = np.where(free & untried & (near @ free.astype(np.float32) > 1), near @ (size * free).astype(np.float32), 0)
        centre = weight.argmax() if len(weight) else 0
        if not len(weight) or weight[centre] < LEAST_BALL:
            break
        untried[centre] = False
        mine = np.flatnonzero((near[centre] > 0) & free)
        middle = (units[mine] * size[mine, None]).sum(axis=0)
        middle = (middle / np.linalg.norm(middle)).astype(np.float32).astype(np.float64)
        reach = _angles(units[mine] @ (middle / np.linalg.norm(middle))) + radius[mine]
        mine, reach = mine[reach <= half], reach[reach <= half]
        if len(mine) > 1 and size[mine].sum() >= LEAST_BALL:
            first = mine[ids[mine].argmin()]
            ball[mine], is_first[mine], free[mine] = ids[first], False, False
            # Never 0, which stands for single vectors.
            vectors[first], radius[first], size[first], is_first[first] = middle, reach.max() + _SLACK, size[mine].sum(), True
    none = pa.array(~is_first)
    columns = [pa.array(labels), lists(vectors, part.column("vector").type.value_type), pa.array(radius), pa.array(size)]
    columns = [pa.compute.if_else(none, pa.scalar(None, x.type), x) for x in columns]
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ball), *columns],
                                      ["id", "ball", "label", "vector", "radius", "size"])


def _merge_groups(vectors: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Balls, and the ball of each vector (id, ball): large groups of copies become few balls.

    Goes on with other orders, and balls of balls, until a round merges less than a hundredth.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                yield _merge_slice(batch.slice(start, SLICE), least)

    kind = vectors.schema["vector"].dataType.simpleString()
    balls = vectors.withColumn("radius", F.lit(0.0)).withColumn("size", F.lit(1).cast("long"))
    members, seed = vectors.select("id", F.col("id").alias("ball")), 1000
    while True:
        merged = stored(_in_orders(balls, seed, 1).mapInArrow(merge, f"id long, ball long, {_BALL.format(kind=kind)}"), "balls")
        moved = merged.where("id != ball").select(F.col("id").alias("ball"), F.col("ball").alias("into"))
        members = stored(members.join(moved, "ball", "left").select("id", F.coalesce("into", "ball").alias("ball")), "members")
        balls, seed = merged.where("vector is not null").drop("ball"), seed + 1
        if moved.count() * 100 <= merged.count():
            return balls, members


def _neighbours_in_slices(balls: DataFrame, seed: int, least: float) -> DataFrame:
    """Links, possible links and each ball's nearest others, among those that lie together in an order."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                ids, labels, radius = (part.column(name).to_numpy() for name in ("id", "label", "radius"))
                units = _units(part.column("vector"))
                cosines = np.where((labels[:, None] == labels) & (ids[:, None] != ids), units @ units.T, -2)
                yield _pairs(ids, ids, cosines, radius[:, None] + radius, least)

    return _in_orders(balls, seed, ORDERS).mapInArrow(compare, _PAIR).dropDuplicates(["a", "b"])


def _pairs(ids: np.ndarray, others: np.ndarray, cosines: np.ndarray, radii: np.ndarray, least: float) -> pa.RecordBatch:
    """Rows of the graph from a matrix of cosines, in which -2 marks pairs that are not to be compared."""
    relation = np.where(cosines > -2, _relations(cosines, radii, least), 0)
    angle = _angles(cosines) - radii
    place = min(NEAREST, angle.shape[1]) - 1
    last = np.partition(angle, place, axis=1)[:, place] if angle.size else angle
    # Two ends of a link have a common neighbour only if it is within twice the linking angle of either.
    near = (cosines > -2) & (angle <= 2 * np.arccos(least)) & (angle <= last.reshape(-1, 1))
    row, column = np.nonzero((relation > 0) | near)
    a, b = ids[row], others[column]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (
        np.minimum(a, b), np.maximum(a, b), angle[row, column], relation[row, column].astype(np.int64))], ["a", "b", "angle", "relation"])


def _refine(graph: DataFrame, balls: DataFrame, least: float) -> DataFrame:
    """Compare neighbours of neighbours until no more links turn up.

    A ball's list holds its nearest others. Where all of these are links, there may be more of them, so
    the list is as long as the ball has links.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = (_units(batch.column("vector_a")) * _units(batch.column("vector_b"))).sum(axis=1)
            radii = batch.column("radii").to_numpy()
            relation, angle = _relations(cosines, radii, least), _angles(cosines) - radii
            kept = (relation > 0) | (angle <= 2 * np.arccos(least))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(angle), pa.array(relation.astype(np.int64))],
                                             ["a", "b", "angle", "relation"]).filter(pa.array(kept))

    one = balls.select(F.col("id").alias("a"), F.col("vector").alias("vector_a"), F.col("radius").alias("radius_a"))
    other = balls.select(F.col("id").alias("b"), F.col("vector").alias("vector_b"), F.col("radius").alias("radius_b"))
    while True:
        ends = graph.select("a", "b", "angle", "relation").union(graph.select("b", "a", "angle", "relation"))
        ranked = ends.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy("angle", "b")))
        nearest = ranked.where(F.col("rank") <= NEAREST).select("a", F.col("b").alias("near"))
        listed = ends.where("relation > 0").select("a", "b").union(nearest).distinct()
        unknown = nearest.join(listed, "a").where("near != b").select(
            F.least("near", "b").alias("a"), F.greatest("near", "b").alias("b")).distinct().join(graph, ["a", "b"], "left_anti")
        found = stored(unknown.join(one, "a").join(other, "b").select(
            "a", "b", "vector_a", "vector_b", (F.col("radius_a") + F.col("radius_b")).alias("radii")).mapInArrow(compare, _PAIR), "found")
        graph = stored(graph.union(found), "neighbours")
        if found.where("relation > 0").isEmpty():
            return graph


def _audit(graph: DataFrame, balls: DataFrame, seed: int, least: float) -> tuple[DataFrame, float]:
    """The graph with all links of some balls, and the share of these that it had before."""
    some = balls.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(AUDITED).select("id", "label", "vector", "radius").toPandas()
    asked = pa.array(some["vector"].tolist(), pa.list_(pa.float64()))
    ids, labels, radius = (some[name].to_numpy() for name in ("id", "label", "radius"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.column("id").to_numpy()
            cosines = _units(asked) @ _units(batch.column("vector")).T
            cosines[(labels[:, None] != batch.column("label").to_numpy()) | (ids[:, None] == others)] = -2
            yield _pairs(ids, others, cosines, radius[:, None] + batch.column("radius").to_numpy(), least)

    links = stored(balls.mapInArrow(look_up, _PAIR).where("relation > 0").dropDuplicates(["a", "b"]), "audited")
    missed = stored(links.join(graph, ["a", "b"], "left_anti").select(links.columns), "missed")
    total, lost = links.count(), missed.count()
    return graph.union(missed), 1 - lost / max(total, 1)


def _links_of_members(unclear: DataFrame, balls: DataFrame, vectors: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """(a, b, id, n): members of two balls that may be linked in part, with the number of their links."""
    ends = unclear.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(balls, "id").select(
        F.col("id").alias("ball"), F.ceil(F.col("size") / CHUNK).alias("chunks"))
    chunks = stored(vectors.join(members, "id").join(ends, "ball").groupBy(
        "ball", F.expr("pmod(xxhash64(id), chunks)").alias("chunk")).agg(F.collect_list(F.struct("id", "vector")).alias("rows")).select(
        "ball", F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("vectors")), "chunks")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, *columns in zip(*(batch.column(i) for i in range(6)), strict=True):
                ids_a, rows_a, ids_b, rows_b = (x.values.to_numpy() for x in columns)
                one, other = (rows.astype(np.float64).reshape(len(ids), -1) for ids, rows in ((ids_a, rows_a), (ids_b, rows_b)))
                lengths = np.linalg.norm(one, axis=1)[:, None] * np.linalg.norm(other, axis=1)
                linked = one @ other.T / lengths >= least
                n = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
                found = pa.RecordBatch.from_arrays([pa.array([a.as_py()] * len(n)), pa.array([b.as_py()] * len(n)),
                                                    pa.array(np.concatenate([ids_a, ids_b])), pa.array(n)], ["a", "b", "id", "n"])
                yield found.filter(pa.array(n > 0))

    return stored(unclear.select("a", "b").join(chunks.toDF("a", "ids_a", "rows_a"), "a").join(
        chunks.toDF("b", "ids_b", "rows_b"), "b").select("a", "b", "ids_a", "rows_a", "ids_b", "rows_b").mapInArrow(
        count, "a long, b long, id long, n long"), "member-links")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of rows (vec_id, embedding, label).

    Two vectors are linked if their labels are equal whole numbers and their cosine is at least
    ``least_cosine``. ``n_links`` counts a vector's links, ``component_id`` is the smallest vec_id that
    links lead to, and that vector is ``kept``.

    Groups of copies that are all linked with each other are first merged to balls, so that their links
    are counted without listing them. Each ball starts with neighbours that lie near it in random orders;
    neighbours of neighbours are then compared until no link is added. An audit looks up all links of some
    balls among all rows, and as long as the graph had less than 99 % of them, further orders are added.

    Vectors that are null, empty, zero, hold a null or non-finite component, have no label or another
    length than most are linked with nothing. Of several rows with one vec_id, the one with the smallest
    label, then vector, is used, and one row is returned. Rows without vec_id are left out.
    Other columns are ignored.
    """
    vector = F.when(is_finite_vector(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull(),
                    F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")))
    every = stored(vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min(vector).alias("x")).select("id", "x.label", "x.vector"), "vectors")
    usable = of_common_length(every.where("vector is not null"), "vector")
    balls, members = _merge_groups(usable, least_cosine)

    seed = 0
    graph = stored(_neighbours_in_slices(balls, seed, least_cosine), "neighbours")
    while True:
        graph, recall = _audit(_refine(graph, balls, least_cosine), balls, seed, least_cosine)
        if recall >= LEAST_RECALL:
            break
        seed += ORDERS
        graph = stored(graph.union(_neighbours_in_slices(balls, seed, least_cosine)).dropDuplicates(["a", "b"]), "neighbours")
    graph = stored(graph.where("relation > 0"), "links")

    partly = _links_of_members(graph.where("relation = 1"), balls, usable, members, least_cosine)
    whole = graph.where("relation = 2").select("a", "b")
    sizes = balls.select(F.col("id").alias("b"), "size")
    of_balls = whole.union(whole.select("b", "a")).join(sizes, "b").groupBy(F.col("a").alias("ball")).agg(F.sum("size").alias("n_whole"))
    components = connected_components(whole.union(partly.select("a", "b").distinct())).withColumnRenamed("id", "ball")
    counted = members.join(balls.select(F.col("id").alias("ball"), "size"), "ball").join(of_balls, "ball", "left").join(
        components, "ball", "left").join(partly.groupBy("id").agg(F.sum("n").alias("n_partly")), "id", "left")
    n_links = F.col("size") - 1 + F.coalesce("n_whole", F.lit(0)) + F.coalesce("n_partly", F.lit(0))
    found = counted.select("id", n_links.alias("n_links"), F.coalesce("component", "ball").alias("component_id"))
    return every.select("id").join(found, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings of equal labels."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
