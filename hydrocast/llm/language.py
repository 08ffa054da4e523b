"""Identify a text's language: first its family, then the language within the family."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from hydrocast.sources.tables import read_table

#: ISO 639-1 codes by language family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne or pa sd si ur",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms su tl",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNDETERMINED = "und"
_BUCKETS = 4096
_SPLITS = 64


def features(text: str) -> np.ndarray:
    """Unit vector of the square roots of hashed byte-trigram counts of the lower-cased text."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    grams = (raw[:-2] * np.uint32(65599) + raw[1:-1]) * np.uint32(65599) + raw[2:]
    counts = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=_BUCKETS)
    vector = np.sqrt(counts.astype(np.float32))
    return vector / max(np.linalg.norm(vector), 1e-9)


def train_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights (the last one is the bias) of a linear support vector machine with squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):  # accelerated gradient descent; the loss has curvature of at most 4
        slack = np.maximum(0, 1 - y * (x @ ahead))
        after = ahead - (penalty * ahead - 2 * (share * slack * y) @ x) / (4 + penalty)
        ahead, weights = after + step / (step + 3) * (after - weights), after
    return weights


class LanguageModel:
    """One machine per pair of families, and one per pair of languages within a family."""

    def __init__(self, vectors: np.ndarray, languages: list[str]):
        languages = np.array(languages, dtype=object)
        families = np.array([_FAMILY_OF.get(x, x) for x in languages], dtype=object)
        self.families = self._pairwise(vectors, families)
        self.languages = {f: self._pairwise(vectors[families == f], languages[families == f]) for f in set(families)}

    @staticmethod
    def _pairwise(vectors, labels):
        names = sorted(set(labels))
        machines = []
        for a, b in combinations(range(len(names)), 2):
            rows = (labels == names[a]) | (labels == names[b])
            machines.append((a, b, train_svm(vectors[rows], labels[rows] == names[a])))
        return names, machines

    @staticmethod
    def _vote(vector, names, machines) -> tuple[str, float]:
        """The name with most votes, ties by margin, and how clearly it wins its weakest duel."""
        wins, weakest = np.zeros(len(names)), np.ones(len(names))
        for a, b, weights in machines:
            margin = float(vector @ weights[:-1] + weights[-1])
            sure = 1 / (1 + np.exp(-4 * margin))
            wins[a], wins[b] = wins[a] + (margin >= 0) + sure / 1e3, wins[b] + (margin < 0) + (1 - sure) / 1e3
            weakest[a], weakest[b] = min(weakest[a], sure), min(weakest[b], 1 - sure)
        best = int(np.argmax(wins))
        return names[best], float(weakest[best])

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        vector = features(text)
        family, sure = self._vote(vector, *self.families)
        language, surer = self._vote(vector, *self.languages[family])
        return language, sure * surer


def fit_language_model(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from at most ``per_language`` documents of each language, picked by a hash of doc_id.

    ``labelled`` has doc_id, text and lang; rows with a null or without a letter teach nothing. Without
    any label the model calls every text undetermined.
    """
    rows = labelled.select("doc_id", "text", "lang").dropna().where(F.col("text").rlike(r"\p{L}"))
    # First choose within splits of each language, so that a frequent one does not meet in one task.
    chosen = rows.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    chosen = chosen.withColumn("split", F.pmod("hash", F.lit(_SPLITS)))
    for group in (["lang", "split"], ["lang"]):
        nth = F.row_number().over(Window.partitionBy(group).orderBy("hash", "doc_id"))
        chosen = chosen.withColumn("n", nth).where(F.col("n") <= per_language)

    def vectors(batches):
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "vector": [features(t).tobytes() for t in batch["text"]]})

    # The chosen ids are bounded by per_language and the number of languages.
    sample = rows.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("lang", "text")
    sample = sample.mapInPandas(vectors, "lang string, vector binary").toPandas()
    x = np.frombuffer(b"".join(sample["vector"]), np.float32).reshape(-1, _BUCKETS)
    return LanguageModel(x, sample["lang"].tolist())


def _predict(batches: Iterator[pd.DataFrame], model: LanguageModel) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [model.predict(text) for text in batch["text"]]
        yield batch.assign(lang_pred=[f[0] for f in found], score=[f[1] for f in found])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), from the text alone.

    Texts that are null or have no letter are ``und`` with score 0. The whole text counts, however
    long. Columns named lang_pred or score are replaced; repeated rows get equal answers.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInPandas(partial(_predict, model=model), schema)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw a quarter of them."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_language_model(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
