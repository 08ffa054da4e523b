"""Repeated bytes and passages against brute force; all texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from hydrocast.llm.passage_dedup import remove_repeated_passages
from hydrocast.llm.substring_dedup import remove_repeated_bytes
from hydrocast.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, lang string, start string"


def corpus():
    """Short texts over few words, with copies, shared passages, nulls and odd characters."""
    rng = random.Random(5)
    words = ["sea", "é", "salt", "wave", "日本", "a", "deep", "\x0b", "tide\x00", "naïve"]
    phrase = [" ".join(rng.choices(words, k=12)) for _ in range(6)]
    texts = [None, "", " \n", "one", "sea " * 60, "sea " * 60]
    for _ in range(60):
        texts.append(rng.choice([" ", "\n"]).join(rng.choice(phrase) if rng.random() < 0.5 else
                                                " ".join(rng.choices(words, k=rng.randint(1, 9)))
                                                for _ in range(rng.randint(1, 6))))
    texts += ["foam " * 60, f"one {'kelp and foam at low water ' * 60}two"]  # each repeats only within itself
    return [(i * 3, t, None, "x") for i, t in enumerate(texts)]


def spans(flags):
    return len(re.findall("1+", "".join("1" if f else "0" for f in flags)))


@pytest.mark.parametrize("most_variants", [1000, 1])
def test_repeated_bytes_match_brute_force(spark, most_variants):
    rows, length = corpus(), 30
    raw = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(b[i : i + length] for b in raw.values() for i in range(len(b) - length + 1))
    want = {}
    for i, b in raw.items():
        gone = [False] * len(b)
        for s in range(len(b) - length + 1):
            if seen[b[s : s + length]] > 1:
                gone[s : s + length] = [True] * length
        want[i] = (bytes(c for c, g in zip(b, gone) if not g), len(b), sum(gone), spans(gone))
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), length, 8, most_variants).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == want
    assert len(got) == len(rows)


@pytest.mark.parametrize("most_variants", [1000, 1])
def test_repeated_passages_match_brute_force(spark, most_variants):
    rows, length, seen, want = corpus(), 7, set(), {}
    for i, t, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = [False] * len(words)
        for s in range(len(words) - length + 1):
            window = tuple(words[s : s + length])
            if window in seen:
                gone[s : s + length] = [True] * length
            seen.add(window)
        want[i] = (" ".join(w for w, g in zip(words, gone) if not g).encode(), len(words), sum(gone))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length, 3, most_variants).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_words, r.n_removed) for r in got} == want
    assert len(got) == len(rows)


def test_empty_table_and_repeated_or_unnamed_rows(spark):
    text = "salt and deep water " * 10
    for clean in (remove_repeated_bytes, remove_repeated_passages):
        assert clean(spark.createDataFrame([], SCHEMA)).count() == 0
        rows = spark.createDataFrame([(None, "x" * 500, None, None), (1, None, None, None)], SCHEMA)
        assert sorted(r.n_removed for r in clean(rows).collect()) == [0, 0]
    twice = spark.createDataFrame([(1, text, None, None)] * 2, SCHEMA)
    assert [r.n_removed for r in remove_repeated_bytes(twice, 50, 9).collect()] == [len(text)] * 2
    kept = {hashlib.sha256(r.kept).hexdigest() for r in remove_repeated_passages(twice).collect()}
    assert len(kept) == 1


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(0)
    for n in [*range(12), 50, 200]:
        for symbols in (1, 2, 9):
            s = rng.integers(1, symbols + 1, n)
            assert suffix_array(s).tolist() == sorted(range(n), key=lambda i: tuple(s[i:]))
