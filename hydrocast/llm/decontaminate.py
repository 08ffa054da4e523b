"""Find benchmark passages in training documents, even with some words replaced."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.llm.hashing import mix, word_tokens
from hydrocast.llm.storage import stored
from hydrocast.sources.tables import read_table

#: Spaced seeds: words under a 0 may differ. The short one finds items of 8 to 13 words wherever the
#: words stand that were replaced.
MASKS = ("11011001", "10110101", "11100011", "101111")
#: Items of fewer words have to match in all of them.
LEAST_REPLACED = 8
#: Most benchmark words that one pass over the documents looks for.
BLOCK_WORDS = 2_000_000
_PUNCTUATION = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
_WEIGHTS = np.random.default_rng(23).integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def normal_words(raw: bytes) -> np.ndarray:
    """Hashes of the words, with A-Z lower-cased and ASCII punctuation read as space."""
    return word_tokens(raw.lower().translate(_PUNCTUATION))


def _seeds(tokens: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words under the mask's ones, at each position where the mask fits."""
    n = max(0, len(tokens) - len(mask) + 1)
    total = np.zeros(n, np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            total += tokens[i : i + n] * _WEIGHTS[i]
    return mix(total)


class PassageIndex:
    """Seeds of a block of benchmark items, and the check around a hit."""

    def __init__(self, items: list[tuple[int, bytes]], window: int, percent: int):
        self.ids = [i for i, _ in items]
        self.tokens = [normal_words(raw) for _, raw in items]
        self.window, self.percent = window, percent
        self.tables = []
        for mask in MASKS:
            seeds = [_seeds(t, mask) for t in self.tokens]
            sizes = [len(s) for s in seeds]
            keys = np.concatenate([*seeds, np.zeros(0, np.uint64)])
            order = np.argsort(keys, kind="stable")
            item = np.repeat(np.arange(len(seeds)), sizes)[order]
            place = np.concatenate([*(np.arange(n) for n in sizes), np.zeros(0, np.int64)])[order]
            maybe = np.zeros(1 << 22, bool)
            maybe[keys >> np.uint64(42)] = True
            self.tables.append((mask, keys[order], item, place, maybe))

    def overlaps(self, raw: bytes) -> list[tuple[int, int, int]]:
        """(item id, first word, matching words) of each passage found in the document."""
        tokens = normal_words(raw)
        diagonals = set()
        for mask, keys, item, place, maybe in self.tables:
            seeds = _seeds(tokens, mask)
            at = np.flatnonzero(maybe[seeds >> np.uint64(42)])
            low, high = np.searchsorted(keys, seeds[at]), np.searchsorted(keys, seeds[at], side="right")
            for p, a, b in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist(), strict=True):
                diagonals.update(zip(item[a:b].tolist(), (p - place[a:b]).tolist(), strict=True))
        best: dict[int, tuple[int, int]] = {}
        for i, shift in sorted(diagonals):
            own = self.tokens[i]
            low, high = max(0, -shift), min(len(own), len(tokens) - shift)
            equal = own[low:high] == tokens[low + shift : high + shift]
            window = min(self.window, len(own))
            sums = np.concatenate([[0], np.cumsum(equal)])
            percent = self.percent if len(own) >= LEAST_REPLACED else 100
            inside = np.flatnonzero(100 * (sums[window:] - sums[:-window]) >= percent * window)
            if len(inside):
                start, matching = low + shift + int(inside[0]), int(sums[inside[-1] + window] - sums[inside[0]])
                if matching > best.get(i, (0, 0))[1]:
                    best[i] = (start, matching)
        return [(self.ids[i], *found) for i, found in best.items()]


def _find(batches: Iterator[pd.DataFrame], index: PassageIndex) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(doc_id, *found) for doc_id, raw in batch.itertuples(index=False) for found in index.overlaps(raw)]
        yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "matching_words"])


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    block, words = [], 0
    for row in items.toLocalIterator():
        block.append((row["item_id"], bytes(row["raw"])))
        words += len(row["raw"]) // 4 + 1
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    if block:
        yield block


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, first_word, matching_words): which documents hold which benchmark passages.

    A document holds an item if some ``window`` consecutive words of both, aligned one to one, agree
    in at least ``percent`` of places; an item that is shorter than the window has to fit as a whole.
    Alignments are looked for where seeds of spaced words meet, so replaced words do not hide a
    passage. Items of six or seven words have to match in all of them; shorter ones are too short to tell
    and are never found. The benchmark
    is sent to the executors in blocks of bounded size, with one pass over the documents for each.
    Nulls match nothing; repeated rows are reported once.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("raw")).dropna()
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("raw")).dropna()
    schema = "doc_id long, item_id long, first_word long, matching_words long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items):
        index = PassageIndex(block, window, percent)
        found = found.union(texts.mapInPandas(partial(_find, index=index), schema))
    return found.distinct()


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage; rows without doc_id stay."""
    found = stored(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage that a training document holds."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
