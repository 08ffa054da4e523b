"""Count the documents and tokens of flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _scan(batches: Iterator[pd.DataFrame], dtype: str, end_id: int, block_tokens: int) -> Iterator[pd.DataFrame]:
    """The stretches between separators, block by block; a block's first and last may be parts."""
    step = block_tokens * np.dtype(dtype).itemsize
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            for block, at in enumerate(range(0, len(content), step)):
                ids = np.frombuffer(content, dtype, min(step, len(content) - at) // np.dtype(dtype).itemsize, at)
                ends = np.flatnonzero(ids == end_id) + 1
                cuts = np.concatenate([[0], ends, [len(ids)]])
                sizes = np.diff(cuts)
                yield pd.DataFrame({"path": path, "block": block, "nth": np.arange(len(sizes)), "tokens": sizes,
                                    "ended": np.arange(len(sizes)) < len(ends)})


def count_tokens(files: DataFrame, end_id: int, dtype: str = "<u2", block_tokens: int = 1 << 20) -> DataFrame:
    """(path, document, n_tokens, ended): the documents of each flat token file, in file order.

    ``files`` has (path, content), as Spark's ``binaryFile`` source reads them; ``dtype`` is how an id
    is stored. Documents end with ``end_id``, which counts as one of their tokens. The number of
    separators in all earlier blocks, a prefix sum, numbers a block's documents, and the parts of a
    document that spans blocks are added up. Tokens after the last separator form a document with
    ``ended`` false. Empty files and null contents have no documents.
    """
    parts = files.select("path", "content").dropna().mapInPandas(
        partial(_scan, dtype=dtype, end_id=end_id, block_tokens=block_tokens),
        "path string, block long, nth long, tokens long, ended boolean")
    blocks = parts.groupBy("path", "block").agg(F.count_if("ended").alias("ends"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "block", F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("before"))
    documents = parts.join(blocks, ["path", "block"]).groupBy(
        "path", (F.col("before") + F.col("nth")).alias("document")).agg(
        F.sum("tokens").alias("n_tokens"), F.max("ended").alias("ended"))
    return documents.where("n_tokens > 0")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole flat files as (path, content); write shards of at most a few hundred MB, one per task."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
