"""Turn raw documents into packed training sequences, one stored table per stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.llm import decontaminate, language, line_dedup, near_duplicates, packing
from hydrocast.llm.storage import stored
from hydrocast.sources.tables import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label every document with the language of its text, and drop those that have none.

    Without any labelled document there is nothing to learn from, and all stay as they are.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs
    found = language.identify_languages(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that nearly repeat earlier ones, and drop documents of which nothing else is left."""
    cut = line_dedup.remove_repeated_lines(docs)
    left = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\p{L}"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the smallest id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(stored(groups.where("not kept").select("doc_id"), "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.without_benchmark(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every remaining document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("languages", keep_identified_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
