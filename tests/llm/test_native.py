"""Statistics, line and tool-call operators; all texts are made up for the tests."""

import json
import random
import re
from collections import Counter
from hydrocast.llm.quality import reject_outliers
from hydrocast.llm.tool_calls import call_levels, link_tool_calls

SCHEMA = "doc_id long, text string, lang string, source string, words string, size long"


def test_statistics_match_brute_force_and_junk_is_rejected(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\x0b", "a b c", "a a a a a", "é b\né b\né b\n\nx", "x y z x y z x y", "日本 <b> #1 | & $%*>"]
    texts += [" ".join(rng.choices("abcdefg", k=rng.randint(1, 90))) for _ in range(60)]
    texts += ["\n".join(" ".join(f"{rng.choice('salt wave tide deep'.split())}{rng.randint(0, 999)}" for _ in range(9))
                        for _ in range(rng.randint(8, 40))) for _ in range(150)]
    texts += ["\n".join(f"<b># {i} | $ % & * <i> ||| ###" for i in range(60))]
    rows = [(i, t, "en" if i > 7 else None, "s", "x", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in reject_outliers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, t, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = Counter(triples)
        repeated = {k + j for k, x in enumerate(triples) if seen[x] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")),
            len(lines) - len(set(lines)), len(repeated)), t
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    usual = [got[i] for i in range(len(texts) - 151, len(texts) - 1)]
    assert sum(r.kept for r in usual) == len(usual) and not got[len(texts) - 1].kept
    assert reject_outliers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_groups_are_judged_by_their_language_or_all(spark):
    rng = random.Random(4)
    usual = [" ".join(f"{rng.choice('salt wave tide deep'.split())}{rng.randint(0, 999)}" for _ in range(90)) for _ in range(80)]
    junk = " ".join(f"<#{i}|$%&*>" for i in range(90))
    rows = [(i, t, "en", f"s{i % 8}", "x", 1) for i, t in enumerate(usual)]
    rows += [(100, junk, "en", "s1", "x", 1), (101, junk, "fo", "s1", "x", 1), (102, usual[0], "fo", "s2", "x", 1)]
    got = reject_outliers(spark.createDataFrame(rows, SCHEMA)).where("not kept").collect()
    assert sorted(r.doc_id for r in got) == [100, 101]


def test_a_mostly_repeated_text_is_rejected_for_that_alone(spark):
    rng = random.Random(9)
    texts = ["\n".join(" ".join(f"{rng.choice('salt wave tide deep'.split())}{rng.randint(0, 999)}" for _ in range(9))
                       for _ in range(20)) for _ in range(80)]
    texts.append("\n".join(f"{line}\nwave100 tide200" for line in texts[0].split("\n")))
    texts.append("\n".join([*texts[1].split("\n"), texts[1].split("\n")[3]]))  # a single repeated line is usual
    rows = [(i, t, "en", "s", "x", 1) for i, t in enumerate(texts)]
    got = reject_outliers(spark.createDataFrame(rows, SCHEMA)).where("not kept").collect()
    assert [(r.doc_id, r.base_failed) for r in got] == [(80, False)]


def test_levels_of_calls_equal_walking_all_needs(spark):
    # Made-up calls: long chains, calls that need several others, circles and unknown ids.
    rng = random.Random(8)
    needs = {}
    for conv in range(4):
        for i in range(120):
            some = [i - 1] if conv == 0 else rng.sample(range(max(0, i - 6), i + (rng.random() < 0.02) * 5 + 1), k=min(i, rng.choice([0, 1, 1, 1, 2])))
            needs[conv, i] = {(conv, j) for j in some}
    levels = {}
    while ready := [c for c, of in needs.items() if c not in levels and all(x in levels for x in of if x in needs)]:
        levels |= {c: max((levels[x] + 1 for x in needs[c] if x in needs), default=0) for c in ready}
    calls = [(conv, f"c{i}", json.dumps({f"a{j}": f"$c{j}" for _, j in of})) for (conv, i), of in needs.items()]
    found = call_levels(spark.createDataFrame(calls, "conv_id long, call_id string, arguments string")).collect()
    assert len(found) == len(levels) < len(needs)
    assert {(r.conv_id, int(r.call_id[1:])): r.level for r in found} == levels


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [(1, 1, "a", "find", '{"q": "sea", "n": 2}'), (1, 3, "b", "find", '{"n": "$a", "q":"x", "z": {"k": 1, "b": [1]}}'),
             (1, 5, "c", "find", '{"q": "$b", "n": "many"}'), (1, 6, "a", "find", "{}"), (2, 1, "a", "find", "[1]"),
             (2, 2, "x", "other", '{"q": "$y"}'), (2, 3, "y", "find", '{"q": "$x"}'), (2, 4, "z", "find", "not json"),
             (None, 1, "a", "find", "{}"), (3, 1, "n", None, None)]
    results = [(1, 2, "a", "wave"), (1, 4, "b", None), (1, 7, "a", "late"), (2, 9, "lost", "?")]
    schemas = [("find", "q", "string", True), ("find", "n", "number", False)]
    got = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame(schemas, "name string, parameter string, type string, required boolean")).collect()
    got = {(r.conv_id, r.call_id): r for r in got}
    assert len(got) == 9
    assert got[1, "a"].message == '{"arguments":{"n":2,"q":"sea"},"id":"a","name":"find","result":"wave"}'
    assert json.loads(got[1, "b"].message)["arguments"]["z"] == {"b": [1], "k": 1}
    assert [got[1, x].level for x in "abc"] == [0, 1, 2]
    assert got[1, "a"].problems == [] and got[1, "b"].problems == ["unexpected z"]
    assert got[1, "c"].problems == ["no result", "type of n"]
    assert got[2, "a"].problems == ["no result", "not an object"] == got[2, "z"].problems
    assert got[2, "x"].problems == ["no result", "circular", "unknown tool"]
    assert got[2, "lost"].problems == ["no call"]
    assert got[3, "n"].problems == ["no result", "unknown tool", "not an object"]
