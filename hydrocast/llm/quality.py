"""Text statistics and rejection of documents that are outliers among their kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrocast.llm.storage import stored
from hydrocast.sources.tables import read_table

_SPACE = r"[\x20\x09-\x0D]+"
_GROUP = ["lang", "source"]
#: Each transformed statistic with the least standard deviation it counts with, so that a statistic
#: that is nearly constant in a group does not turn a single symbol into an outlier. They are small enough that a text that mostly repeats
#: itself is rejected for that alone.
FEATURES = {
    "log_word_length": ("ln((word_chars + 1) / (n_words + 1))", 0.05),
    "root_symbol_share": ("sqrt(n_symbols / (word_chars + 1))", 0.1),
    "root_repeated_lines": ("sqrt(n_dup_lines / (n_lines + 1))", 0.11),
    "root_repeated_words": ("sqrt(n_repeat_words / (n_words + 1))", 0.11),
}
#: Quantiles of the chi-square distribution with four degrees of freedom: 0.5 and 0.99999.
CHI2_MEDIAN, CHI2_CUTOFF = 3.357, 28.47


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    A window's hash and position share one number, the position in its lowest bits, so that one sort
    brings equal windows together.
    """
    n = F.size(words)
    mask = F.pow(F.lit(2.0), F.ceil(F.log2(n + 1))).cast("long") - 1
    triples = F.arrays_zip(words, F.slice(words, 2, F.greatest(n, F.lit(1))), F.slice(words, 3, F.greatest(n, F.lit(1))))
    triples = F.slice(triples, 1, F.greatest(n - 2, F.lit(0)))
    keyed = F.sort_array(F.transform(triples, lambda t, i: F.xxhash64(t).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))

    def found(keys: Column, mask: Column) -> Column:
        def same(a, b):
            return F.coalesce(a.bitwiseXOR(b) <= mask, F.lit(False)) & F.coalesce(a.bitwiseXOR(b) >= 0, F.lit(False))
        twice = F.filter(keys, lambda k, i: same(k, F.get(keys, i - 1)) | same(k, F.get(keys, i + 1)))
        return F.sort_array(F.transform(twice, lambda k: k.bitwiseAND(mask)))

    at = _let(F.struct(keyed.alias("keys"), mask.alias("mask")), lambda s: found(s["keys"], s["mask"]))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(at, start, lambda s, p: F.struct(
        (s["n"] + p + 3 - F.greatest(p, s["end"])).alias("n"), (p + 3).alias("end")), lambda s: s["n"])


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, lang, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    Words are runs of characters other than space and \\x09-\\x0D. Lines count if they hold a word. A
    null text has none of all these.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def counts(words: Column, lines: Column) -> list[Column]:
        return [F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                _repeat_words(words).alias("n_repeat_words")]

    parts = F.struct(F.array_remove(F.split(text, _SPACE), "").alias("words"),
                     F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return docs.select(
        F.col("doc_id").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in _GROUP),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(parts, lambda p: F.struct(*counts(p["words"], p["lines"]))).alias("s"),
    ).select("doc_id", *_GROUP, "n_symbols", "s.*")


def _distance(center: list[Column], root: list[list[Column]]) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the covariance's Cholesky root."""
    scaled: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - center[i]
        for k in range(i):
            rest = rest - root[i][k] * scaled[k]
        scaled.append(rest / root[i][i])
    return sum((z * z for z in scaled[1:]), scaled[0] * scaled[0])


def _estimate(rows: DataFrame) -> DataFrame:
    """Per scope: mean and Cholesky root of the covariance, with the least deviations added."""
    names = list(FEATURES)
    cells = [(i, k) for i in range(len(names)) for k in range(i + 1)]
    moments = rows.groupBy("scope").agg(
        *(F.avg(n).alias(f"m{i}") for i, n in enumerate(names)),
        *(F.covar_pop(names[i], names[k]).alias(f"c{i}{k}") for i, k in cells))
    for i, k in cells:
        rest = F.col(f"c{i}{k}") + (FEATURES[names[i]][1] ** 2 if i == k else 0)
        for j in range(k):
            rest = rest - F.col(f"r{i}{j}") * F.col(f"r{k}{j}")
        moments = moments.withColumn(f"r{i}{k}", F.sqrt(rest) if i == k else rest / F.col(f"r{k}{k}"))
    return moments.select("scope", *(f"m{i}" for i in range(len(names))), *(f"r{i}{k}" for i, k in cells))


def reject_outliers(docs: DataFrame, steps: int = 3, least_group: int = 50) -> DataFrame:
    """Statistics of every row, with base_failed, distance and kept.

    A document fails the base rules with fewer than 50 words, or if more than half of its words lie in
    repeated three-word windows. Among the others of one language and source, the half that lies
    closest together is found by the concentration steps of the minimum covariance determinant: start
    from medians, estimate mean and covariance of the closest half, measure all distances anew, repeat.
    Documents beyond the 0.99999 quantile of the distance are rejected.

    Groups of fewer than ``least_group`` documents say too little about what is usual. They are judged
    by the estimate over their whole language or, if that is small too, over all documents. Null
    languages and sources form groups of their own, shared with empty ones. Repeated rows count as often
    as they occur. Other columns are ignored.
    """
    names = list(FEATURES)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(text_statistics(docs).withColumn("base_failed", failed).withColumns(
        {n: F.expr(f) for n, (f, _) in FEATURES.items()}), "text-statistics")
    usual = rows.where("not base_failed")

    sizes = usual.groupBy(_GROUP).count()
    language = F.sum("count").over(Window.partitionBy("lang"))
    scopes = [F.array(*_GROUP), F.array("lang"), F.array().cast("array<string>")]
    scope = F.when(F.col("count") >= least_group, scopes[0]).when(language >= least_group, scopes[1]).otherwise(scopes[2])
    judged_by = stored(sizes.select(*_GROUP, scope.alias("scope")), "group-scopes")
    feeds = judged_by.select(*_GROUP, F.explode(F.array(*scopes)).alias("scope"))
    usual = usual.join(feeds.join(judged_by.select("scope").distinct(), "scope"), _GROUP)

    middle = stored(usual.groupBy("scope").agg(
        *(F.percentile_approx(n, 0.5, 10000).alias(f"m{i}") for i, n in enumerate(names))), "group-medians")
    spread = [[F.lit(FEATURES[n][1] if i == k else 0.0) for k in range(i + 1)] for i, n in enumerate(names)]
    measured = usual.join(middle, "scope").withColumn("distance", _distance([F.col(f"m{i}") for i in range(len(names))], spread))
    for _ in range(steps):
        half = stored(measured.groupBy("scope").agg(F.percentile_approx("distance", 0.5, 1000).alias("half")), "half-distances")
        closest = measured.join(half, "scope").where("distance <= half")
        shape = stored(_estimate(closest), "group-shapes")
        root = [[F.col(f"r{i}{k}") for k in range(i + 1)] for i in range(len(names))]
        measured = usual.join(shape, "scope").withColumn("distance", _distance([F.col(f"m{i}") for i in range(len(names))], root))
    # The closest half has too small a covariance; its median distance tells by how much.
    half = stored(measured.groupBy("scope").agg(F.percentile_approx("distance", 0.5, 1000).alias("half")), "half-distances")
    judged = rows.join(judged_by.join(shape, "scope").join(half, "scope"), _GROUP, "left").withColumn(
        "distance", F.when(~F.col("base_failed"), _distance([F.col(f"m{i}") for i in range(len(names))], root)
                           / F.greatest(F.col("half") / CHI2_MEDIAN, F.lit(1.0))))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= CHI2_CUTOFF, F.lit(True))).alias("kept"), "distance")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return reject_outliers(read_table(spark, data_dir, "documents"))
