"""Runs against a plain search over all periods, on made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.llm import periodic_runs as m


def plain_runs(words, least=m.MIN_WORDS):
    found = {}
    for p in range(1, len(words) // m.MIN_REPEATS + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(least, m.MIN_REPEATS * p):
                    found.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made(seed):
    """Few different words, with stretches that repeat."""
    rng, words = random.Random(seed), []
    while len(words) < rng.choice([0, 5, 30, 200, 900]):
        part = [rng.randrange(rng.choice([1, 2, 5, 50])) for _ in range(rng.randrange(1, 60))]
        words += part * rng.choice([1, 1, 2, 3, 4, 7]) + part[:rng.randrange(len(part))]
    return words


@pytest.mark.parametrize("pairs", [50, m.PAIRS])
def test_equals_a_plain_search(monkeypatch, pairs):
    monkeypatch.setattr(m, "PAIRS", pairs)
    for seed in range(12):
        texts = [made(seed * 100 + i) for i in range(25)]
        texts[3] = texts[7] = texts[5]
        got = m.find_runs([np.array(t, np.int64) for t in texts])
        assert [[tuple(r) for r in rows.tolist()] for rows in got] == [plain_runs(t) for t in texts]


def test_common_extensions():
    rng = random.Random(4)
    words = np.array([*(rng.choice([0, 0, 0, 1]) for _ in range(700)), 2])
    places = np.array([(rng.randrange(700), rng.randrange(700)) for _ in range(4000)])
    a, b = places[places[:, 0] != places[:, 1]].T
    plain = [next(k for k in range(701) if words[max(i, j) + k] != words[min(i, j) + k] or max(i, j) + k == 700) for i, j in zip(a, b, strict=True)]
    assert m.Extensions(words).common(a, b).tolist() == plain


def test_documents(spark, docs, no_docs, texts):
    found = m.periodic_runs(docs)
    assert found.count() == len(texts) and m.periodic_runs(no_docs).count() == 0
    loop = "start " + "over and over " * 9 + "then end"
    rows = [(1, loop), (2, None), (3, " \t"), (None, loop)]
    found = m.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    once = (30, [(1, 27, 3)], "start over and over then end")
    assert got == {1: once, 2: (0, [], ""), 3: (0, [], ""), None: once}
    digests = m.run_digests(found).where("doc_id = 1 OR doc_id = 2").orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in digests] == [(1, 1, 1, 27, 3, 9000), (2, 0, None, None, None, None)]
    assert found.select(F.sha2("collapsed", 256)).where("sha2(collapsed, 256) IS NULL").count() == 0
