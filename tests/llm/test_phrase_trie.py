"""Collocations against a plain count of all phrases, on small invented texts."""

import random
import re
from collections import Counter

import pytest

from sealwright.llm import phrasetrie

ODD = [None, "", " \t ", "a", "New\tYork, new york. NEW  YORK!new york\nnew", "É é É\x0bé\x00x É é", "one " * 3000]


def rows():
    rng = random.Random(5)
    words = "the of new york city ring über a b c Über".split()
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "", "", ".", " ,"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += ["new york city hall"] * 20 + ODD
    out = [(i, t, [None, "en", "und", "fr"][i % 4], 1) for i, t in enumerate(texts)]
    return [*out, out[0], out[0]]


def brute(table, least, absorbed, top):
    found, out = {}, []
    for _, text, lang, _ in table:
        counts = found.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[()] += len(words)
            counts.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in found.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = {}
        for q in candidates:
            for p in {q[i:j] for i in range(len(q)) for j in range(i + 1, len(q) + 1)} - {q}:
                inside[p] = max(inside.get(p, 0), f[q])
        scored = []
        for p in candidates:
            if 100 * inside.get(p, -1) >= absorbed * f[p]:
                continue
            score, k = min((1000 * f[p] * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, f[()], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least,absorbed,top,burst,limit", [(5, 100, 30, 2048, 600_000), (2, 80, 2000, 3, 40)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, least, absorbed, top, burst, limit):
    monkeypatch.setattr(phrasetrie.PhraseTrie.__init__, "__defaults__", (burst,))
    monkeypatch.setattr(phrasetrie, "TRIE_LIMIT", limit)
    docs = spark.createDataFrame(rows(), "doc_id long, text string, lang string, n long")
    found = phrasetrie.collocations(docs, least, absorbed, top).collect()
    assert sorted(map(tuple, found)) == brute(rows(), least, absorbed, top) and len(found) > 20


def test_spilled_subtrees_add_up():
    rng, trie, want, got = random.Random(2), phrasetrie.PhraseTrie(burst=2), Counter(), Counter()
    for _ in range(3000):
        phrase = tuple(rng.randrange(1, 6) for _ in range(rng.randrange(1, 5)))
        trie.add(phrase, 2)
        want[phrase] += 2
        if trie.size > 200:
            out = dict(trie.spill(100))
            assert trie.size <= 100 and not {p[0] for p in out} & set(trie.root)
            got.update(out)
    got.update(dict(trie.spill(0)))
    assert got == want and trie.size == 0


def test_scores_may_pass_64_bits(spark):
    counts = spark.createDataFrame([("x", "", 2**40), ("x", "a", 2**30), ("x", "b", 2**31), ("x", "a b", 2**30)], phrasetrie.COUNTS)
    row = phrasetrie._scored(spark.createDataFrame([("x", "a b", 2**30)], "lang string, phrase string, a long"), counts).first()
    assert row.score == 1000 * 2**30 * 2**40 // (2**30 * 2**31)


def test_empty_table(spark):
    assert phrasetrie.collocations(spark.createDataFrame([], "lang string, text string"), 2, 100, 5).count() == 0
