"""Exact top-k search by integer inner product, with MaxScore pruning.

Every vector component is a search term.  A query term's contribution to a
score is bounded within a shard by the largest product it can reach there.
Terms are ordered by that bound.  The smallest ones, whose bounds together
cannot lift a vector over the score needed to enter the top k, are
non-essential: postings are traversed for the essential terms only, and the
others are probed for the vectors that can still compete.  Shards are searched
apart and their top-k lists merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.common import read_table

SCALE = 64
TOP_K = 20
# Vectors in a shard and queries in a block; each pair of them is one unit of work with bounded memory.
SHARD_ROWS = 8192
BLOCK_ROWS = 4096

HITS = "query_id long, query long, vec_id long, score long"


def quantized(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, terms): floor(scale * x) of each component.

    Rows with a NULL id or vector, or a NULL or non-finite component, are left out.
    """
    v = F.col(vector_column)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & v.isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(v, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("terms"),
    )


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of terms, one column-major posting list per term; short vectors are filled with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64, order="F")
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(flat)) - np.repeat(lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py(), lengths)] = flat
    return out


def search_shard(query_ids, keys, queries, ids, postings, k: int):
    """(query id, query key, vector id, score) of the k best vectors of one shard for each query, itself left out.

    Sums stay exact: float64 is used only where every possible sum is below 2**53.
    """
    low, high = postings.min(axis=0), postings.max(axis=0)
    widest = np.abs(queries).max(initial=0) * max(np.abs(low).max(initial=0), np.abs(high).max(initial=0))
    exact = np.float64 if float(widest) * postings.shape[1] < 2.0**53 else np.int64
    postings, queries = postings.astype(exact, order="F"), queries.astype(exact)
    bounds = np.maximum(queries * low.astype(exact), queries * high.astype(exact))
    found = []
    seeds = np.linspace(0, len(ids) - 1, min(len(ids), 8 * k)).astype(np.int64)
    for query_id, key, query, bound in zip(query_ids, keys, queries, bounds, strict=True):
        # The k-th best score of some vectors is a score that every answer must reach.
        first = (postings[seeds] @ query)[ids[seeds] != query_id]
        need = np.partition(first, len(first) - k)[len(first) - k] if len(first) >= k else None
        order = np.argsort(-bound, kind="stable")
        rest = np.concatenate([np.cumsum(bound[order][::-1])[::-1][1:], [0]])
        # Essential terms: those before the point from which the bounds alone stay under the needed score.
        essential = len(order) if need is None else max(1, int(np.argmax(rest < need)) + 1)
        terms = order[:essential]
        score = postings[:, terms] @ query[terms]
        rows = np.flatnonzero(ids != query_id)
        score = score[rows]
        for at in range(essential, len(order)):
            keep = score + rest[at - 1] >= need
            rows, score = rows[keep], score[keep]
            score = score + postings[rows, order[at]] * query[order[at]]
        best = np.lexsort((ids[rows], -score))[:k]
        found += [(int(query_id), int(key), int(ids[rows[i]]), int(score[i])) for i in best]
    return found


def top_k_search(queries: DataFrame, vectors: DataFrame, k: int = TOP_K,
                 shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k best vectors; ties go to the smaller id.

    Both inputs hold (id, terms) as ``quantized`` returns them.  A query never
    finds a vector of its own id.  Equal query rows are searched once; queries that share an id but not
    their terms get k results each.  Repeated vectors each take a place of their
    own.  With fewer than k candidates all are returned; empty inputs give no rows.
    """
    queries = queries.select("id", "terms").distinct().withColumn("query", F.xxhash64("id", "terms"))
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    part = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    left = queries.withColumn("block", part(blocks, 1)).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    right = vectors.withColumn("shard", part(shards, 2)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(wanted: pa.Table, stock: pa.Table) -> pa.Table:
        rows = []
        if wanted.num_rows and stock.num_rows:
            width = max(max(len(x) for x in t["terms"]) for t in (wanted, stock))
            if width:
                rows = search_shard(wanted["id"].to_numpy(), wanted["query"].to_numpy(), _matrix(wanted["terms"], width),
                                    stock["id"].to_numpy(), _matrix(stock["terms"], width), k)
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "query", "vec_id", "score"), columns, strict=True)})

    hits = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, HITS)
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = quantized(read_table(spark, folder, "embeddings"), "vec_id", "embedding", SCALE)
    return top_k_search(vectors.where(F.col("id") % 20 == 0), vectors)
