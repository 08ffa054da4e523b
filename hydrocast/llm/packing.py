"""Pack tokenised documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrocast.llm.storage import stored
from hydrocast.llm.tokenize import END_OF_TEXT, default_vocabulary, encode_texts
from hydrocast.sources.tables import read_table

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _pieces(batches: Iterator[pd.DataFrame], vocabulary: str, capacity: int, end_id: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch["doc_id"], encode_texts(batch["raw"].tolist(), vocabulary, end_id, END_OF_TEXT), strict=True):
            raw = ids.astype("<u4").tobytes()
            rows += [(doc_id, at, min(capacity, len(ids) - at), zlib.crc32(raw[4 * at : 4 * (at + capacity)]), len(ids))
                     for at in range(0, len(ids), capacity)]
        yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def fill_closest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as close to ``room`` as it gets.

    Bit s of ``reach`` says that some choice sums to s. Each length is added in portions of 1, 2, 4,
    ... pieces; walking back over the portions recovers the counts.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, portion = min(counts[length], room // length), 1
        while left:
            take = min(portion, left)
            steps.append((reach, length, take))
            reach |= (reach << (length * take)) & mask
            left, portion = left - take, 2 * portion
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Minimum bin slack over piece lengths: which ranks of each length go to which sequences.

    A sequence starts with the longest piece left, and the closest filling joins it. The same filling
    is used as often as the counts allow, so the plan depends on the number of lengths (at most
    ``capacity``), not on the number of pieces.
    """
    counts = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    while counts:
        longest = max(counts)
        left = counts | {longest: counts[longest] - 1}
        filling = fill_closest({n: c for n, c in left.items() if c}, capacity - longest)
        filling[longest] = filling.get(longest, 0) + 1
        times = min(counts[n] // k for n, k in filling.items())
        offset = 0
        for n, k in filling.items():
            rows.append((n, used[n], k, sequence, offset))
            used[n] += k * times
            offset += n * k
            counts[n] -= k * times
            if not counts[n]:
                del counts[n]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first_rank", "each", "sequence_id", "offset"]).sort_values(
        ["length", "first_rank"], ignore_index=True)


def _place(batches: Iterator[pd.DataFrame], plan: pd.DataFrame) -> Iterator[pd.DataFrame]:
    # Ranks stay below 2**50 and lengths below 2**13, so both fit one sortable number.
    keys = (plan["length"].to_numpy() << 50) + plan["first_rank"].to_numpy()
    for batch in batches:
        row = plan.iloc[np.searchsorted(keys, (batch["length"].to_numpy() << 50) + batch["rank"].to_numpy(), side="right") - 1]
        nth = batch["rank"].to_numpy() - row["first_rank"].to_numpy()
        each = row["each"].to_numpy()
        batch["sequence_id"] = row["sequence_id"].to_numpy() + nth // each
        batch["offset"] = row["offset"].to_numpy() + nth % each * batch["length"].to_numpy()
        yield batch.drop(columns="rank")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every document becomes its token ids plus ``end_id``, cut at multiples of ``capacity`` (at most
    8191); the pieces of a sequence fill it from offset 0 without gaps. A null or empty text is the
    single id ``end_id``; the vocabulary's end-of-document token within a text is one id. Repeated rows are packed once each. Other columns are ignored.
    """
    raw = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("raw"))
    cut = partial(_pieces, vocabulary=vocabulary or default_vocabulary(), capacity=capacity, end_id=end_id)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(raw.mapInPandas(cut, _PIECES), "token-pieces").withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)))

    # A piece's rank among those of its length: its rank in a bucket plus what earlier buckets hold.
    group = ["length", "bucket"]
    sizes = pieces.groupBy(group).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")
    ranked = pieces.withColumn("nth", F.row_number().over(Window.partitionBy(group).orderBy("doc_id", "start")) - 1)
    ranked = ranked.join(sizes.withColumn("before", before), group)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    ranked = ranked.select(*_columns(_PIECES), (F.col("nth") + F.col("before")).alias("rank"))
    return ranked.mapInPandas(partial(_place, plan=plan_sequences(counts, capacity)),
                              f"{_PIECES}, sequence_id long, offset long")


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
