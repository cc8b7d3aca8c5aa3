"""Select documents that resemble a target corpus, by importance resampling.

Words, marks and their pairs are hashed into buckets.  One generative model
counts the buckets of target texts, another those of all raw texts.  A
document's importance weight is the ratio of its probabilities under both.
Gumbel noise added to the log weights makes the largest keys a sample without
replacement in proportion to the weights.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.llm.common import Memo, hash_share, label_sample, put_column, read_table, stored, with_column, word_number

TERM = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 16
# Labelled texts that may form the target.
MAX_LABELLED = 200_000
SMOOTHING = 1.0
SALT = 29
# This share of the labelled texts is kept out of the target, to see how weights tell unseen texts apart.
CALIBRATION_SHARE = 0.2
# Keys that may be fetched to find the last one that is selected.
MAX_KEYS = 10_000


def buckets_of(text: str | None, numbers: dict) -> np.ndarray:
    """The buckets of a text's words and marks, and of pairs of neighbours; a repeated word is one kind of pair."""
    terms = TERM.findall((text or "").lower())
    own = np.fromiter(map(numbers.__getitem__, terms), np.uint64, len(terms))
    pairs = (own[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[1:]) >> np.uint64(20)
    pairs[own[:-1] == own[1:]] = 0
    return (np.concatenate([own, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def _add(held: tuple[list, list], raw: np.ndarray, target: np.ndarray) -> None:
    for own, sums in zip(held, ((raw,), (raw, target)), strict=True):
        if own:
            counts = np.bincount(np.concatenate(own), minlength=BUCKETS)
            for total in sums:
                total += counts


def bucket_counts(texts: DataFrame) -> DataFrame:
    """(bucket, raw, target) from rows of (text, label); every text is raw, those of label 1 are target too."""

    def count(batches):
        numbers = Memo(word_number)
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            held, terms = ([], []), 0
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                held[label == 1].append(own := buckets_of(text.as_py(), numbers))
                terms += len(own)
                if terms > 1_000_000:
                    _add(held, raw, target)
                    held, terms = ([], []), 0
            _add(held, raw, target)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, raw[seen], target[seen])], names=["bucket", "raw", "target"])

    return texts.select("text", "label").mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")
    )


def _for_calibration() -> Column:
    return hash_share("doc_id", 31) < CALIBRATION_SHARE


def log_weights(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` with a last column ``log_weight``: the log ratio of target to raw probability; 0 without words.

    ``labels`` holds (doc_id, quality 0/1); texts of quality 1 are the target, but for those ``target_share`` needs.
    """
    known = F.broadcast(label_sample(labels, "quality", max_labelled).where(~_for_calibration()))
    counts = bucket_counts(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(known, "doc_id", "left")).toArrow()
    raw = np.full(BUCKETS, SMOOTHING)
    raw[counts["bucket"].to_numpy()] += counts["raw"].to_numpy()
    # The target starts from the raw distribution, so that buckets it has not met say little.
    target = SMOOTHING * raw / raw.mean()
    target[counts["bucket"].to_numpy()] += counts["target"].to_numpy()
    ratio = docs.sparkSession.sparkContext.broadcast(np.log(target / target.sum()) - np.log(raw / raw.sum()))

    def weigh(batches):
        numbers = Memo(word_number)
        for batch in batches:
            at = [n.lower() for n in batch.schema.names].index("text")
            found = [float(ratio.value[buckets_of(t.as_py(), numbers)].sum()) for t in batch.column(at)]
            yield put_column(batch, "log_weight", pa.array(found, pa.float64()))

    return docs.mapInArrow(weigh, with_column(docs.schema, "log_weight", T.DoubleType()))


def target_share(weighted: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> float:
    """The share of ``weighted`` that is like the target, at the upper end of what the labels leave open.

    Rows over a cut in the weights are counted, and the count is corrected by how many good and other labelled texts lie over it.
    So an input that has been cleaned before keeps what it has.  Three standard errors are added, so that the sample has room for
    every text like the target.  It is 1 where the input holds no labelled text of either kind.
    """
    known = F.broadcast(label_sample(labels, "quality", max_labelled).where(_for_calibration()))
    seen = weighted.select("doc_id", "log_weight").join(known, "doc_id").groupBy("doc_id").agg(
        F.first("label").alias("label"), F.avg("log_weight").alias("log_weight")
    ).toArrow()
    label, weight = seen["label"].to_numpy(), seen["log_weight"].to_numpy()
    good, other = np.sort(weight[label == 1]), np.sort(weight[label == 0])
    if not len(good) or not len(other):
        return 1.0
    cuts = np.unique(weight)
    over = lambda values: (len(values) - np.searchsorted(values, cuts) + 0.5) / (len(values) + 1)
    right, wrong = over(good), over(other)
    at = int(np.argmax(right - wrong))
    right, wrong = float(right[at]), float(wrong[at])
    if right <= wrong:
        return 1.0
    row = weighted.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("log_weight") >= float(cuts[at])).alias("over")).first()
    share = min(1.0, max(0.0, (row.over / max(1, row.n) - wrong) / (right - wrong)))
    variance = share**2 * right * (1 - right) / len(good) + (1 - share) ** 2 * wrong * (1 - wrong) / len(other)
    return min(1.0, share + 3 * variance**0.5 / (right - wrong))


def key_at_rank(keys: DataFrame, column: str, rank: int) -> float:
    """The ``rank``-th largest value (from 1), found by counting in ever narrower ranges."""
    value = F.col(column)
    low, high = keys.agg(F.min(value), F.max(value)).first()
    while True:
        inside = keys.where(value.between(low, high))
        width = (high - low) / 1000
        if width <= 0 or low + width == low:
            return high
        part = F.least(F.floor((value - F.lit(low)) / F.lit(width)), F.lit(999))
        rows = inside.groupBy(part.alias("part")).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        ).orderBy(F.desc("part")).collect()
        for row in rows:
            if rank <= row.n:
                break
            rank -= row.n
        low, high = row.low, row.high
        if row.n <= MAX_KEYS:
            found = sorted((r[0] for r in keys.where(value.between(low, high)).select(value).collect()), reverse=True)
            return found[rank - 1]


def gumbel_top_k(weighted: DataFrame, share: float | Callable[[DataFrame], float]) -> DataFrame:
    """``weighted`` with last columns ``sample_key`` and ``selected``; the given share of the rows is selected.

    ``share`` may also be a function that finds it from the weighted rows, which are stored by then.

    The noise depends on doc_id alone, so a run can be repeated; a NULL doc_id has noise of its own.  Rows that tie with the last one
    selected are selected too, as are all rows that repeat a selected document.
    """
    uniform = F.greatest(hash_share("doc_id", SALT), F.lit(2.0**-31))
    keyed = stored(weighted.drop("sample_key", "selected").withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))), "sample-keys")
    rows = keyed.count()
    rank = min(rows, int(np.ceil(rows * (share(keyed) if callable(share) else share))))
    if not rank:
        return keyed.withColumn("selected", F.lit(False))
    return keyed.withColumn("selected", F.col("sample_key") >= F.lit(key_at_rank(keyed, "sample_key", rank)))


def document_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight and whether it is in the sample."""
    labels = read_table(spark, folder, "labels")
    weighted = log_weights(read_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return gumbel_top_k(weighted.drop("text"), lambda rows: target_share(rows, labels))
