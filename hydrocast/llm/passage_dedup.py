"""Remove word passages that occurred earlier, by matching against suffix automata."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.llm.hashing import word_bounds
from hydrocast.llm.repeats import covered, flagged_runs, repeated_spans
from hydrocast.sources.tables import read_table


class SuffixAutomaton:
    """Suffix automaton over several sequences, grown one symbol at a time."""

    def __init__(self):
        self.steps, self.link, self.size = [{}], [-1], [0]

    def matches(self, symbols: list) -> list[int]:
        """Add a sequence; per symbol, the length of the longest string ending there that occurred before."""
        steps, link, size, last, found = self.steps, self.link, self.size, 0, []
        for symbol in symbols:
            known = steps[last].get(symbol)
            if known is None:
                new = len(steps)
                steps.append({})
                size.append(size[last] + 1)
                link.append(0)
                at = last
                while at >= 0 and symbol not in steps[at]:
                    steps[at][symbol] = new
                    at = link[at]
                if at >= 0:
                    link[new] = self._state(at, symbol)
                last = new
                found.append(size[link[new]])
            else:
                last = self._state(last, symbol)
                found.append(size[last])
        return found

    def _state(self, at: int, symbol) -> int:
        """The state of exactly the longest string of ``at`` plus ``symbol``, split off if needed."""
        steps, link, size = self.steps, self.link, self.size
        to = steps[at][symbol]
        if size[to] == size[at] + 1:
            return to
        copy = len(steps)
        steps.append(steps[to].copy())
        size.append(size[at] + 1)
        link.append(link[to])
        link[to] = copy
        while at >= 0 and steps[at].get(symbol) == to:
            steps[at][symbol] = copy
            at = link[at]
        return copy


def _judge(runs: pd.DataFrame, length: int) -> pd.DataFrame:
    """Stream a shard's runs through one automaton per anchor, in the order of the corpus.

    The automaton holds all that came earlier, so a window repeats if the matching statistic at its
    last word reaches its length. Runs with different anchors have no window in common.
    """
    found = []
    runs = runs.sort_values(["anchor", "first_doc", "first_start"], kind="stable")
    anchor, automaton = None, None
    for row in runs.itertuples(index=False):
        if row.anchor != anchor:
            anchor, automaton = row.anchor, SuffixAutomaton()
        matches = np.array(automaton.matches(np.frombuffer(row.tokens, np.uint64).tolist()))
        starts, sizes = flagged_runs(matches[length - 1 :] >= length)
        found += [(row.anchor, row.content, row.first_doc, row.first_start, s, n) for s, n in zip(starts, sizes, strict=True)]
    return pd.DataFrame(found, columns=["anchor", "content", "first_doc", "first_start", "offset", "size"])


def _cut(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, raw, starts, sizes in batch.itertuples(index=False):
            raw = raw or b""
            begins, ends = word_bounds(raw)
            gone = covered(len(begins), starts, sizes, length)
            kept = b" ".join([raw[b:e] for b, e in zip(begins[~gone].tolist(), ends[~gone].tolist(), strict=True)])
            rows.append((doc_id, kept, len(begins), int(gone.sum())))
        yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, length: int = 20, seed: int = 5, most_variants: int | None = None) -> DataFrame:
    """(doc_id, kept binary, n_words, n_removed) for every row of ``docs``.

    A word goes if it lies in a window of ``length`` words whose sequence already started earlier: in
    a document with a smaller doc_id, or further up in the same one. Windows are judged on the input.
    ``kept`` is the remaining words joined by single spaces. A null text has no words, and a row
    without doc_id is kept whole. Repeated rows count as one document, so both keep the same words.
    Rows that share a doc_id but not the text lose each other's spans too, so ids should be unique.
    """
    spans = repeated_spans(docs, "words", length, seed, True, partial(_judge, length=length), most_variants)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("raw"))
    return texts.join(spans, "doc_id", "left").mapInPandas(
        partial(_cut, length=length), "doc_id long, kept binary, n_words long, n_removed long")


def repeated_passages_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier passage, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
