"""Toxicity and quality weights against plain versions that follow the definitions, on made-up texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerframe.llm import quality, toxicity
from ledgerframe.llm.common import hash_share, word_number


class PlainKneserNey:
    """Probability of a word's characters in one class, worked out anew from the word list for each of them."""

    def __init__(self, own: list[str], other: list[str]):
        self.words = [[f"^{w}$" for w in own], [f"^{w}$" for w in other]]
        self.characters = {c for words in self.words for w in words for c in w[1:]}
        self.known: dict = {}

    def count(self, gram: str, side: int) -> int:
        """Occurrences of whole contexts; distinct characters to the left of shorter ones."""
        if (gram, side) not in self.known:
            places = [(w, i) for w in self.words[side] for i in range(1, len(w)) if w[:i + 1].endswith(gram) and i + 1 >= len(gram)]
            whole = len(gram) == toxicity.CONTEXT + 1 or gram[0] == "^"
            self.known[gram, side] = len(places) if whole else len({w[i - len(gram)] for w, i in places if i >= len(gram)})
        return self.known[gram, side]

    def size(self, gram: str) -> int:
        return self.count(gram, 0) + (self.count(gram, 1) if len(gram) < toxicity.OWN else 0)

    def probability(self, gram: str) -> float:
        if not gram:
            return 1 / (1 + len(self.characters))
        following = [n for c in self.characters if (n := self.size(gram[:-1] + c))]
        shorter = self.probability(gram[1:])
        if not following:
            return shorter
        kept = max(self.size(gram) - toxicity.DISCOUNT, 0) + toxicity.DISCOUNT * len(following) * shorter
        return kept / sum(following)


def test_toxicity_equals_a_plain_kneser_ney_model(spark):
    rng = np.random.default_rng(8)
    word = lambda letters: "".join(rng.choice(list(letters), rng.integers(1, 8)))
    stock = [[word("abcd") for _ in range(25)], [word("bcde") for _ in range(12)]]
    made = []
    for i in range(160):
        toxic = int(i % 3 == 0)
        words = [str(rng.choice(stock[toxic if rng.random() < 0.6 else 0])) for _ in range(rng.integers(1, 9))] + [word("abcdef")] * (i % 2)
        made.append((i, " ".join(words), toxic))
    frame = spark.createDataFrame([*made, (900, None, 1), (901, " ", 0)], "doc_id long, text string, toxic int")
    found = {r.doc_id: r.toxicity for r in toxicity.toxicity_scores(frame.drop("toxic"), frame.select("doc_id", "toxic")).collect()}

    part = {i: zlib.crc32(str(i).encode()) % 4 for i, _, _ in made}
    learnt = [[w for i, text, label in made if part[i] < 2 and label == side for w in text.split()] for side in (0, 1)]
    ordinary, toxic = PlainKneserNey(*learnt), PlainKneserNey(*learnt[::-1])
    ratio = {}
    for w in {w for _, text, _ in made for w in text.split()}:
        grams = [f"^{w}$"[max(0, i - toxicity.CONTEXT):i + 1] for i in range(1, len(w) + 2)]
        ratio[w] = sum(math.log(toxic.probability(g) / ordinary.probability(g)) for g in grams)
    difference = {i: sum(ratio[w] for w in text.split()) / len(text.split()) for i, text, _ in made}
    check = [(difference[i], label) for i, _, label in made if part[i] == 3]
    slope, start = toxicity.fit_curve(*(np.array(x, float) for x in zip(*check, strict=True)))
    want = {i: 1 / (1 + math.exp(-(slope * d + start))) for i, d in difference.items()} | {900: 0.0, 901: 0.0}
    assert found == pytest.approx(want, abs=1e-6)


def test_quality_weights_equal_plain_importance_weights(spark):
    rng = np.random.default_rng(9)
    words = "amber basin cedar delta ember fjord !! ... grove 12".split()
    made = [(i, " ".join(rng.choice(words[i % 4:], rng.integers(0, 30))), int(i % 4 > 1)) for i in range(300)]
    frame = spark.createDataFrame([*made, (900, None, 1)], "doc_id long, text string, quality int")
    labels = frame.select("doc_id", "quality").where("doc_id % 2 = 0")
    sample = quality.gumbel_top_k(quality.log_weights(frame.drop("quality"), labels), 0.4).collect()

    def features(text):
        terms = [int(word_number(t)) for t in quality.TERM.findall((text or "").lower())]
        pairs = [0 if a == b else (a * 0x9E3779B97F4A7C15 + b) % 2**64 >> 20 for a, b in zip(terms, terms[1:])]
        return [x % quality.BUCKETS for x in terms + pairs]

    shares = {r.doc_id: r for r in frame.select("doc_id", hash_share("doc_id", 31).alias("kept_out"), hash_share("doc_id", quality.SALT).alias("u")).collect()}
    raw, target = Counter(), Counter()
    for i, text, good in [*made, (900, None, 1)]:
        raw.update(features(text))
        if good and i % 2 == 0 and shares[i].kept_out >= quality.CALIBRATION_SHARE:
            target.update(features(text))
    total, own = raw.total() + quality.BUCKETS, target.total() + quality.BUCKETS
    # The target's smoothing has the shape of the raw counts and the weight of one per bucket.
    weight = lambda b: math.log((target[b] + (raw[b] + 1) * quality.BUCKETS / total) / own) - math.log((raw[b] + 1) / total)
    want = {i: sum(map(weight, features(text))) for i, text, _ in [*made, (900, None, 1)]}
    assert {r.doc_id: r.log_weight for r in sample} == pytest.approx(want, abs=1e-6)
    keys = {i: w - math.log(-math.log(shares[i].u)) for i, w in want.items()}
    chosen = sorted(keys, key=keys.get, reverse=True)[:math.ceil(0.4 * len(keys))]
    assert {r.doc_id for r in sample if r.selected} == set(chosen)
