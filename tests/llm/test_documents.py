"""Near duplicates, languages and benchmark passages; all texts are made up for the tests."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_identified_languages
from hydrocast.llm.components import connected_components
from hydrocast.llm.decontaminate import PassageIndex, benchmark_overlaps, without_benchmark
from hydrocast.llm.language import fit_language_model, identify_languages, predicted_languages

SCHEMA = "doc_id long, text string, lang string, a long, digest string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, 7, "x") for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, n):
    return [f"w{rng.randint(0, 400)}" for _ in range(n)]


def components_of(links, ids):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)]
    links += [(500, i) for i in range(501, 560)] + [(7, 7)]
    ends = {i for a, b in links if a != b for i in (a, b)}
    want = {i: c for i, c in components_of(links, range(600)).items() if i in ends}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == want and len(got) == len(want)


def test_languages_of_unseen_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = predicted_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id")
    held = got.where("held_out and lang_pred != 'und'")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count() > 100
    odd = frame(spark, [None, "", "12 % ½ ²", "x" * 300_000, "the water of the sea"])
    found = {r.doc_id: r for r in identify_languages(odd, fit_language_model(docs)).collect()}
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3 and found[4].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())
    unlabelled = identify_languages(odd, fit_language_model(odd))
    assert unlabelled.where("lang_pred != 'und'").count() == 0


def test_wrong_language_labels_are_replaced(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    text = "the water of the sea and the wind of the north"
    odd = [(-1, text, "de"), (-2, "12 %", "en"), *((10**9 + i, text, "en") for i in range(30))]
    odd = spark.createDataFrame(odd, docs.schema)
    got = {r.doc_id: r.lang for r in keep_identified_languages(spark, docs.union(odd), "").where("doc_id < 0").collect()}
    assert got == {-1: "en"}


@pytest.mark.parametrize("n", range(6, 14))
def test_every_allowed_replacement_in_a_short_item_is_found(n):
    # Made-up words; all choices of as many replaced words as the 80 % rule allows, and one more.
    words = [f"w{i}" for i in range(n)]
    index = PassageIndex([(7, " ".join(words).encode())], window=13, percent=80)
    allowed = n // 5 if n >= 8 else 0
    for k in range(allowed + 2):
        for places in combinations(range(n), k):
            text = " ".join(["before", *("other" if i in places else w for i, w in enumerate(words)), "after"])
            assert bool(index.overlaps(text.encode())) == (k <= allowed), places


def test_benchmark_passages_survive_replaced_words(spark):
    rng = random.Random(6)
    items = [sentence(rng, n) for n in (15, 20, 40, 9, 4)]
    table = spark.createDataFrame([(10 + i, " ".join(w)) for i, w in enumerate(items)] + [(None, "x"), (99, None)],
                                  "item_id long, text string")
    changed = [w if i % 7 != 3 else "other" for i, w in enumerate(items[2])]
    texts = [" ".join(sentence(rng, 200)) for _ in range(30)]
    texts += [f"before {' '.join(items[0]).upper()}! after", " ".join(changed), " ".join(sentence(rng, 50) + items[1][:14]),
              " ".join(items[3]), " ".join(items[4]), None, ""]
    got = benchmark_overlaps(frame(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(30, 10), (31, 12), (32, 11), (33, 13)}
    kept = without_benchmark(frame(spark, texts), table)
    assert kept.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    assert kept.agg(F.count("*")).first()[0] == len(texts) - 4
    assert benchmark_overlaps(frame(spark, texts), table.limit(0)).count() == 0
