"""Tokenising, packing and counting; all texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from hydrocast.llm.packing import fill_closest, pack_documents, plan_sequences
from hydrocast.llm.token_counts import count_tokens
from hydrocast.llm.tokenize import END_OF_TEXT, default_vocabulary, encode_texts

SCHEMA = "doc_id long, text string, length string, rank long"


def odd_texts():
    rng = random.Random(3)
    bits = [" ", "  ", "\n", "\r\n", "\t", "sea", "Salt's", "don't", "é", "É", "ñu", "日本", "　", "\xa0", "\x85", "12", "٣",
            "!!", "...", "'s", " 's", "<|endoftext|>", "\x00", "×", "÷", "ÿ", "€", "é", " ", "wave", ","]
    return [None, "", " ", *("".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(3000)), "sea " * 5000]


def reference(ordinary=False):
    """The vocabulary's tokenizer; ``ordinary`` also encodes the end-of-document token as text."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = ordinary
    return tokenizer


def test_ids_equal_the_tokenizer_of_the_vocabulary():
    texts = odd_texts() + ["<|endoftext|>", "<|endoftext|><|endoftext|> sea"]
    raw = [None if t is None else t.encode() for t in texts]
    for ordinary, special in ((True, None), (False, END_OF_TEXT)):
        want = [[*x.ids, 0] for x in reference(ordinary).encode_batch([t or "" for t in texts], add_special_tokens=False)]
        assert [x.tolist() for x in encode_texts(raw, default_vocabulary(), 0, special)] == want


def test_packing_keeps_every_id_once(spark):
    texts = odd_texts()[:400] + ["deep water " * 700, "tide " * 3000]
    got = pack_documents(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA), capacity=128).toPandas()
    ids = [np.array([*x.ids, 0], "<u4") for x in reference().encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert got["length"].sum() == sum(map(len, ids))
    for doc_id, pieces in got.sort_values("start").groupby("doc_id"):
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[doc_id][p.start : p.start + p.length].tobytes())
            assert p.doc_tokens == len(ids[doc_id])
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s["length"].sum() <= 128
        assert (s["offset"] == s["length"].cumsum() - s["length"]).all()
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 128) + 2
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filling_is_as_close_as_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        counts = {rng.randint(1, 20): rng.randint(1, 3) for _ in range(rng.randint(0, 5))}
        room, sums = rng.randint(0, 40), {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        chosen = fill_closest(counts, room)
        assert all(k <= counts[n] for n, k in chosen.items())
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
    plan = plan_sequences({5: 1000, 3: 10, 8: 4}, 8)
    assert len(plan) < 10


def test_flat_files_give_back_document_sizes(spark):
    rng = np.random.default_rng(2)
    sizes = {"a": [1, 1, 50, 3, 7], "b": [200], "c": []}
    files = [(name, bytearray(b"".join(np.append(rng.integers(1, 9, n - 1), 0).astype("<u2").tobytes() for n in each)))
             for name, each in sizes.items()]
    files.append(("open", bytearray(np.array([4, 0, 5, 5], "<u2").tobytes())))
    files.append(("null", None))
    table = spark.createDataFrame(files, "path string, content binary")
    for block in (1, 3, 16, 1000):
        got = count_tokens(table, 0, block_tokens=block).orderBy("path", "document").collect()
        for name, each in sizes.items():
            assert [r.n_tokens for r in got if r.path == name] == each
        assert [(r.document, r.n_tokens, r.ended) for r in got if r.path == "open"] == [(0, 2, True), (1, 2, False)]
