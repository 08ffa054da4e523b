"""Remove byte strings that occur elsewhere, by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.llm.hashing import byte_tokens, prefix_sums, window_hashes
from hydrocast.llm.repeats import covered, flagged_runs, repeated_spans
from hydrocast.llm.suffix_array import suffix_array
from hydrocast.sources.tables import read_table


def _judge(runs: pd.DataFrame, length: int) -> pd.DataFrame:
    """Sort the suffixes of a shard's runs and compare neighbouring prefixes.

    Suffixes that share their first ``length`` bytes are neighbours in the sorted order, so a window
    repeats if it equals the one before or after it, or if its run has copies.
    """
    raw = b"\0".join(runs["tokens"])
    sizes = runs["tokens"].str.len().to_numpy()
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.frombuffer(raw, np.uint8).astype(np.int64) + 2
    text[begins[1:] - 1] = 1
    windows = runs["windows"].to_numpy()
    run = np.repeat(np.arange(len(runs)), windows)
    starts = begins[run] + np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True

    order = suffix_array(text)
    order = order[is_start[order]]
    prefix = window_hashes(prefix_sums(byte_tokens(raw)), order, order + length)
    equal = prefix[1:] == prefix[:-1]
    flags = np.zeros(len(text), bool)
    flags[order[np.r_[False, equal] | np.r_[equal, False]]] = True
    flags[starts[runs["copies"].to_numpy()[run] > 1]] = True

    at, size = flagged_runs(flags)
    row = np.searchsorted(begins, at, side="right") - 1
    found = runs[["anchor", "content", "first_doc", "first_start"]].iloc[row].reset_index(drop=True)
    return found.assign(offset=at - begins[row], size=size)


def _cut(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, raw, starts, sizes in batch.itertuples(index=False):
            raw = raw or b""
            gone = covered(len(raw), starts, sizes, length)
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            rows.append((doc_id, kept, len(raw), int(gone.sum()), len(flagged_runs(gone)[0])))
        yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_bytes(docs: DataFrame, length: int = 200, seed: int = 40, most_variants: int | None = None) -> DataFrame:
    """(doc_id, kept binary, n_bytes, n_removed, n_spans) for every row of ``docs``.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else in the
    corpus, in the same document or another; no copy is spared. Strings are judged on the input.
    A null text counts as empty, and a row without doc_id is kept whole. Identical rows are copies
    of each other. Rows that share a doc_id but not the text lose each other's spans too, so ids
    should be unique. Columns other than doc_id and text are ignored.
    """
    spans = repeated_spans(docs, "bytes", length, seed, False, partial(_judge, length=length), most_variants)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("raw"))
    return texts.join(spans, "doc_id", "left").mapInPandas(
        partial(_cut, length=length), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_bytes_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, what repeats elsewhere, and a digest of what remains."""
    cleaned = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
