"""Find token windows that occur more than once in a corpus.

A window is ``length`` consecutive tokens (bytes or words) of one document. Comparing every window
with every other is avoided in three steps:

1. Each window is represented by the smallest hash among the ``seed``-token strings inside it, its
   *anchor*. Neighbouring windows mostly share one, so a document falls into a few *runs* of
   windows, and equal windows always have equal anchors. Runs whose anchor stands at one place in the
   corpus cannot repeat and are left out. A phrase said many times in a row is a single run, but its
   anchor stands there many times.
2. Equal runs are collapsed to the first one with a number of copies. The texts of the remaining
   runs are dealt to shards by anchor, so that all windows that can be equal meet in one task of
   bounded size, where a caller's ``judge`` compares them.
3. An anchor may stand in very many different runs, such as those at the edges of a passage that a
   third of all documents share. Beyond ``most_variants`` of them, its windows are dealt out one by
   one under their own hashes instead, which groups of any size survive. By default that is as many
   as would fill a shard alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrocast.llm.hashing import byte_tokens, prefix_sums, sliding_min, window_hashes, word_tokens
from hydrocast.llm.storage import stored

TOKENS = {"bytes": byte_tokens, "words": word_tokens}
SHARD_TOKENS = 1_000_000
MARKS = "anchor long, content long, first_doc long, first_start long, offset long, size long"
_RUNS = "anchor long, content long, doc_id long, start long, windows long, places long"
_PIECES = ("shard long, anchor long, content long, copies long, first_doc long, first_start long, "
           "windows long, tokens binary, offset long, window long")


def _runs(batches: Iterator[pd.DataFrame], unit: str, length: int, seed: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts: list[tuple] = []
        for doc_id, raw in zip(batch["doc_id"], batch["raw"], strict=True):
            tokens = TOKENS[unit](raw)
            if len(tokens) < length:
                continue
            sums = prefix_sums(tokens)
            seeds = window_hashes(sums, slice(None, -seed), slice(seed, None))
            anchors = sliding_min(seeds, length - seed + 1)
            starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
            # Equal windows of one run are only possible if the anchor comes in again after its first window.
            again = seeds[length - seed :] == anchors
            again[starts] = False
            places = 1 + np.add.reduceat(again, starts, dtype=np.int64)
            windows = np.diff(np.r_[starts, len(anchors)])
            content = window_hashes(sums, starts, starts + windows + length - 1)
            parts.append((anchors[starts], content, np.full(len(starts), doc_id), starts, windows, places))
        if parts:
            anchor, content, doc_id, start, windows, places = map(np.concatenate, zip(*parts, strict=True))
            yield pd.DataFrame({"anchor": anchor.view(np.int64), "content": content.view(np.int64),
                                "doc_id": doc_id, "start": start, "windows": windows, "places": places})


def _pieces(batches: Iterator[pd.DataFrame], unit: str, length: int, shards: int) -> Iterator[pd.DataFrame]:
    """The tokens of each wanted run, or for crowded anchors one row per window."""
    run_columns = ["anchor", "content", "copies", "first_start", "windows", "crowded"]
    for batch in batches:
        runs = pd.DataFrame({c: np.concatenate(batch[c].tolist()) for c in run_columns} if len(batch) else {}, columns=run_columns)
        runs.insert(0, "first_doc", np.repeat(batch["doc_id"].to_numpy(), batch["anchor"].str.len()))
        runs["shard"], runs["offset"], runs["window"] = runs["anchor"] % shards, 0, 0
        texts, singles, at = [], [], 0
        for raw, crowded, starts, windows in zip(
                batch["raw"], batch["crowded"], batch["first_start"], batch["windows"], strict=True):
            tokens = raw if unit == "bytes" else word_tokens(raw).tobytes()
            size = 1 if unit == "bytes" else 8
            texts += [tokens[size * s : size * (s + w + length - 1)] for s, w in zip(starts.tolist(), windows.tolist(), strict=True)]
            if crowded.any():
                one = runs.iloc[at : at + len(crowded)][crowded]
                one = one.loc[one.index.repeat(one["windows"])].copy()
                one["offset"] = one.groupby(level=0).cumcount()
                place = (one["first_start"] + one["offset"]).to_numpy()
                one["window"] = window_hashes(prefix_sums(TOKENS[unit](raw)), place, place + length).view(np.int64)
                singles.append(one.assign(tokens=None))
            at += len(crowded)
        runs["tokens"] = texts
        yield runs[~runs["crowded"].astype(bool)].drop(columns="crowded")
        yield from (one.drop(columns="crowded") for one in singles)


def repeated_spans(docs: DataFrame, unit: str, length: int, seed: int, later_only: bool,
                   judge: Callable[[pd.DataFrame], pd.DataFrame], most_variants: int | None = None) -> DataFrame:
    """(doc_id, starts, sizes): per document, runs of window starts that repeat.

    ``later_only`` spares the first occurrence in the order of (doc_id, start). ``judge`` gets the
    runs of one shard (first_doc, first_start, copies, windows, tokens) and returns ``MARKS``: which
    windows of a run repeat. Rows without doc_id or text have no windows.
    """
    most_variants = SHARD_TOKENS // length if most_variants is None else most_variants
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("raw")).dropna()
    runs = texts.mapInPandas(partial(_runs, unit=unit, length=length, seed=seed), _RUNS)
    shared = runs.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1").select("anchor")
    seen = stored(runs.drop("places").join(shared, "anchor"), "repeated-runs")

    key = ["anchor", "content"]
    classes = seen.groupBy(key).agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first"),
        F.first("windows").alias("windows"))
    variants = classes.groupBy("anchor").agg((F.count("*") > most_variants).alias("crowded"))
    classes = stored(classes.join(variants, "anchor"), "distinct-runs")
    tokens = classes.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    wanted = classes.groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct(*key, "copies", F.col("first.start").alias("first_start"), "windows", "crowded")).alias("w"))
    wanted = wanted.select("doc_id", *(F.col(f"w.{c}").alias(c) for c in (*key, "copies", "first_start", "windows", "crowded")))
    cut = partial(_pieces, unit=unit, length=length, shards=tokens // SHARD_TOKENS + 1)
    pieces = stored(texts.join(wanted, "doc_id").mapInPandas(cut, _PIECES), "run-texts")
    marks = pieces.where("tokens is not null").groupBy("shard").applyInPandas(judge, MARKS)

    single = pieces.where("tokens is null").withColumn("at", F.struct("first_doc", F.col("first_start") + F.col("offset")))
    same = single.groupBy("window").agg(F.sum("copies").alias("total"), F.min("at").alias("earliest"))
    again = F.col("at") > F.col("earliest") if later_only else F.col("total") > 1
    marks = marks.unionByName(single.join(same, "window").where(again).select(
        *key, "first_doc", "first_start", "offset", F.lit(1).cast("long").alias("size")))

    if later_only:
        copies = classes.where("copies > 1").select(
            *key, F.col("first.doc_id").alias("first_doc"), F.col("first.start").alias("first_start"),
            F.lit(0).cast("long").alias("offset"), F.col("windows").alias("size"), F.lit(True).alias("later"))
        marks = marks.withColumn("later", F.lit(False)).unionByName(copies)
    found = seen.join(marks, key)
    if later_only:
        found = found.where(F.col("later") == (F.struct("doc_id", "start") != F.struct("first_doc", "first_start")))
    return found.groupBy("doc_id").agg(
        F.collect_list(F.struct((F.col("start") + F.col("offset")).alias("start"), "size")).alias("s")
    ).select("doc_id", F.col("s.start").alias("starts"), F.col("s.size").alias("sizes"))


def flagged_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[0::2], edges[1::2] - edges[0::2]


def covered(n: int, starts, sizes, length: int) -> np.ndarray:
    """Which of ``n`` tokens lie in a window that begins in one of the spans."""
    change = np.zeros(n + 1, np.int64)
    if starts is not None and len(starts):
        starts, sizes = np.asarray(starts, np.int64), np.asarray(sizes, np.int64)
        np.add.at(change, np.minimum(starts, n), 1)
        np.add.at(change, np.minimum(starts + sizes + length - 1, n), -1)
    return np.cumsum(change[:n]) > 0
