"""Toxicity by class-conditional Kneser-Ney models.

One model is learnt from toxic texts and one from ordinary ones.  Each gives
the probability of a word's next character after the four before it, and backs
off to shorter contexts by counts of distinct continuations.  Models of
characters know the stem of a rare or inflected expression.  Below ``OWN``
characters both models share their continuation counts, so that spellings which
neither class has seen say nothing for or against.

A text's score compares its log-likelihoods under both models, per word, so
that length doesn't matter.  A logistic curve, fitted on labelled texts that
the models haven't seen, turns the difference into a score from 0 to 1.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.llm.common import WORD, Memo, label_sample, put_column, read_table, with_column

CONTEXT = 4
OWN = 3
DISCOUNT = 0.75
THRESHOLD = 0.3
# Labelled texts from which the models may learn; more are sampled down to about this many.
MAX_LABELLED = 200_000
# They mark where a word begins and ends.
WORD_ENDS = ("^", "$")


def word_grams(word: str):
    """A word's characters, each with the up to ``CONTEXT`` before it."""
    marked = WORD_ENDS[0] + word + WORD_ENDS[1]
    return (marked[max(0, i - CONTEXT):i + 1] for i in range(1, len(marked)))


def gram_counts(texts: DataFrame) -> DataFrame:
    """(gram, toxic, ordinary) from rows of (text, label)."""

    def count(batches):
        words = (Counter(), Counter())

        def flush():
            grams: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for label, own in enumerate(words):
                for word, n in own.items():
                    for gram in word_grams(word):
                        grams[gram][label] += n
                own.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(list(grams), pa.string()), pa.array([g[1] for g in grams.values()], pa.int64()),
                 pa.array([g[0] for g in grams.values()], pa.int64())],
                names=["gram", "toxic", "ordinary"],
            )

        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words[label].update(WORD.findall((text.as_py() or "").lower()))
            if len(words[0]) + len(words[1]) > 500_000:
                yield flush()
        yield flush()

    grams = texts.select("text", "label").mapInArrow(count, "gram string, toxic long, ordinary long")
    return grams.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


class ClassModels:
    """Log ratios of the toxic to the ordinary Kneser-Ney probability, ready for look-up."""

    def __init__(self, counts: dict[str, tuple[int, int]]):
        # Grams that begin a word or have full length keep their counts; shorter ones count distinct left neighbours.
        levels: list[dict[str, list[int]]] = [{} for _ in range(CONTEXT + 2)]
        for gram, (ordinary, toxic) in counts.items():
            levels[len(gram)][gram] = [ordinary, toxic]
        for size in range(CONTEXT + 1, 1, -1):
            for gram, (a, b) in levels[size].items():
                own = levels[size - 1].setdefault(gram[1:], [0, 0])
                own[0] += a > 0
                own[1] += b > 0
        self.seen: dict[str, float] = {}
        self.backoff: dict[str, float] = {}
        lower: dict[str, tuple[float, float]] = {}
        base = 1 / (1 + len(levels[1]))
        for size in range(1, CONTEXT + 2):
            grams = levels[size]
            if size < OWN:
                grams = {g: [a + b, a + b] for g, (a, b) in grams.items()}
            contexts: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
            for gram, (a, b) in grams.items():
                c = contexts[gram[:-1]]
                c[0] += a
                c[1] += b
                c[2] += a > 0
                c[3] += b > 0
            weights = {}
            for context, (a, b, kinds_a, kinds_b) in contexts.items():
                w = weights[context] = (DISCOUNT * kinds_a / a if a else 1.0, DISCOUNT * kinds_b / b if b else 1.0)
                self.backoff[context] = math.log(w[1] / w[0])
            now = {}
            for gram, own in grams.items():
                context, tail = gram[:-1], lower.get(gram[1:], (base, base))
                p = tuple(
                    (max(own[i] - DISCOUNT, 0) / contexts[context][i] if contexts[context][i] else 0)
                    + weights[context][i] * tail[i]
                    for i in (0, 1)
                )
                now[gram] = p
                self.seen[gram] = math.log(p[1] / p[0])
            lower = now

    def word(self, word: str) -> float:
        """Log ratio of the whole word."""
        total = 0.0
        for gram in word_grams(word):
            while gram and gram not in self.seen:
                total += self.backoff.get(gram[:-1], 0.0)
                gram = gram[1:]
            total += self.seen.get(gram, 0.0)
        return total


def _difference(texts: DataFrame, models, name: str) -> DataFrame:
    """``texts`` with the log-likelihood difference per word; NULL where there is no word."""

    def score(batches):
        words = Memo(models.value.word)
        for batch in batches:
            at = [n.lower() for n in batch.schema.names].index("text")
            found = []
            for text in batch.column(at):
                own = WORD.findall((text.as_py() or "").lower())
                found.append(math.fsum(map(words.__getitem__, own)) / len(own) if own else None)
            yield put_column(batch, name, pa.array(found, pa.float64()))

    return texts.mapInArrow(score, with_column(texts.schema, name, T.DoubleType()))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression, held finite by a small penalty on the slope."""
    if not len(x):
        return 1.0, 0.0
    scale = float(np.std(x)) or 1.0
    a, b = 0.0, math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    z = x / scale
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
        w = np.maximum(p * (1 - p), 1e-9)
        grad = np.array([((p - y) * z).sum() + 1e-2 * a, (p - y).sum()])
        hess = np.array([[(w * z * z).sum() + 1e-2, (w * z).sum()], [(w * z).sum(), w.sum() + 1e-6]])
        step = np.linalg.solve(hess, grad)
        step *= min(1.0, 5 / max(1e-12, np.abs(step).max()))
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-8:
            break
    return max(a, 1e-6) / scale, b


def can_learn(docs: DataFrame, labels: DataFrame) -> bool:
    """Whether ``docs`` has toxic and ordinary labelled texts, both for the models and for the curve."""
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    known = docs.select("doc_id").join(F.broadcast(label_sample(labels, "toxic", MAX_LABELLED)), "doc_id")
    return known.where(part != 2).select((part == 3).alias("check"), "label").distinct().count() == 4


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column | None = None, check: Column | None = None,
                    max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` with a last column ``toxicity`` from 0 to 1; all other columns stay as they are.

    ``labels`` holds (doc_id, toxic 0/1).  ``learn`` and ``check`` say by doc_id which labelled rows feed the models
    and which the curve; they should not overlap.  Texts without words, NULL among them, score 0.
    Without labels the models say nothing, and every text with words scores 0.5.  A column named ``toxicity`` in ``docs`` is replaced.
    """
    share = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    learn, check = share < 2 if learn is None else learn, share == 3 if check is None else check
    known = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(label_sample(labels.where(learn | check), "toxic", max_labelled)), "doc_id"
    )
    counts = gram_counts(known.where(learn)).toArrow()
    models = docs.sparkSession.sparkContext.broadcast(ClassModels(dict(zip(
        counts["gram"].to_pylist(), zip(counts["ordinary"].to_pylist(), counts["toxic"].to_pylist(), strict=True), strict=True
    ))))
    curve = _difference(known.where(check).select("text", "label"), models, "difference").select("difference", "label").dropna().toArrow()
    slope, start = fit_curve(curve["difference"].to_numpy(), curve["label"].to_numpy().astype(float))
    scored = _difference(docs, models, "toxicity")
    curved = 1 / (1 + F.exp(-(F.col("toxicity") * F.lit(slope) + F.lit(start))))
    return scored.withColumn("toxicity", F.coalesce(curved, F.lit(0.0)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is never learnt from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity_scores(docs, read_table(spark, folder, "labels"))
    return scored.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
