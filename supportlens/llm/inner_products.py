"""Exact search for the largest inner products, with vectors bucketed by length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .frames import map_batches, read_table
from .textbytes import window_hashes

#: Rows of a bucket within a block, and coordinates that the coarse bound looks at.
_BUCKET, _COORDINATES = 1024, 16


def _block_top(queries: tuple[np.ndarray, np.ndarray], vectors: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, ...]:
    """The k best vectors of one block for each query: (places of the queries, vector ids, scores).

    Buckets go from long to short vectors.  What a query must still beat,
    divided by the lengths, is the cosine that a bucket has to offer.  Above 1
    the query skips the bucket.  If it is high, the largest coordinates and
    the lengths of the rest bound each product first; products that may count
    are then computed exactly.
    """
    (query_ids, q), (ids, v) = queries, vectors
    exact = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * q.shape[1] < 2**53
    kind = np.float64 if exact else np.int64  # doubles hold such sums exactly, and multiply faster
    lengths, of_queries = (np.sqrt((x.astype(float) ** 2).sum(axis=1)) for x in (v, q))
    order = np.argsort(-lengths, kind="stable")
    ids, v, lengths, real, wanted = ids[order], v[order].astype(kind), lengths[order], v[order].astype(float), q.astype(kind)
    best = np.full((len(q), k), np.iinfo(np.int64).min), np.full((len(q), k), np.iinfo(np.int64).max)
    heavy = np.argsort(-np.square(real).sum(axis=0))
    head, tail = heavy[:_COORDINATES], heavy[_COORDINATES:]
    for at in range(0, len(v), _BUCKET):
        part = slice(at, at + _BUCKET)
        floor = best[0][:, -1].astype(float)
        reach = of_queries * lengths[at] * (1 + 1e-9) + 1
        open_queries = np.flatnonzero(floor <= reach)
        if not len(open_queries):
            continue
        if np.median(floor[open_queries] / reach[open_queries]) > 0.5:
            some = q[open_queries].astype(float)
            rest = [np.sqrt(np.square(x[:, tail]).sum(axis=1)) for x in (some, real[part])]
            bound = some[:, head] @ real[part][:, head].T + np.outer(*rest)
            open_rows, columns = np.nonzero(bound * (1 + np.sign(bound) * 1e-9) + 1 >= floor[open_queries, None])
            scores = np.full((len(open_queries), len(ids[part])), np.iinfo(np.int64).min)
            for i in range(0, len(open_rows), 100_000):
                a, b = open_rows[i : i + 100_000], columns[i : i + 100_000]
                scores[a, b] = np.einsum("ij,ij->i", wanted[open_queries[a]], v[part][b]).astype(np.int64)
        else:
            scores = (wanted[open_queries] @ v[part].T).astype(np.int64)
        scores[query_ids[open_queries, None] == ids[part]] = np.iinfo(np.int64).min
        scores = np.concatenate([best[0][open_queries], scores], axis=1)
        names = np.concatenate([best[1][open_queries], np.broadcast_to(ids[part], (len(open_queries), len(ids[part])))], axis=1)
        # Only what reaches the k-th score can stay; ties go to smaller ids.  ~ reverses the order of all integers, the least included.
        first = np.lexsort((names, ~scores), axis=1)[:, :k] if scores.shape[1] <= 64 else _first(scores, names, k)
        best[0][open_queries], best[1][open_queries] = np.take_along_axis(scores, first, 1), np.take_along_axis(names, first, 1)
    found = best[0] > np.iinfo(np.int64).min
    return np.nonzero(found)[0], best[1][found], best[0][found]


def _first(scores: np.ndarray, names: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k best of each row."""
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    out = np.zeros((len(scores), k), np.int64)
    for i, floor in enumerate(least):
        near = np.flatnonzero(scores[i] >= floor)
        out[i] = near[np.lexsort((names[i][near], ~scores[i][near]))[:k]]
    return out


def top_inner_products(df: DataFrame, is_query: Column, *, k: int = 5, query_block: int = 1024, vector_block: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, among all rows but its own.

    Takes ``vec_id`` (integer) and ``vector`` (array of long), and a condition
    that marks the queries.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, ties by smaller vec_id.  Rows with a null id, vector or
    component take no part.  Vectors are compared with those of equal length
    only, and rows that share the query's id count as its own.

    A query that occurs in several equal rows is searched once.  If an id has
    different vectors, each has its own ranks from 1, under the same query_id.
    Of other rows all take part, so a match that occurs twice takes two ranks.

    Queries and vectors are dealt to blocks of bounded size, and every pair of
    blocks is a piece of work of its own.
    """
    usable = "vec_id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    rows = df.select(F.col("vec_id").cast("long"), "vector", is_query.alias("asks")).where(usable)
    counts = rows.agg(F.count("*").alias("vectors"), F.count_if("asks").alias("queries")).first()
    n_vectors, n_queries = max(1, -(-counts.vectors // vector_block)), max(1, -(-counts.queries // query_block))

    def blocks(part: DataFrame, name: str, n: int) -> DataFrame:
        key = F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name)
        return part.groupBy(key, F.size("vector").alias("size")).agg(F.collect_list(F.struct("vec_id", "vector")).alias({"query": "queries", "vector": "vectors"}[name]))

    asked = blocks(rows.where("asks").select("vec_id", "vector").distinct(), "query", n_queries)
    others = blocks(rows, "vector", n_vectors).withColumn("query", F.explode(F.expr(f"sequence(0L, {n_queries - 1}L)")))
    pairs = others.join(asked, ["query", "size"]).repartition(n_vectors * n_queries, "query", "vector")

    def arrays(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        ids, vectors = block.values.flatten()
        return ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, others in zip(batch.column("queries"), batch.column("vectors")):
                ids, vectors = arrays(asked)
                prints = np.concatenate([window_hashes(v.view(np.uint64), len(v)) for v in vectors]).view(np.int64)
                place, *found = _block_top((ids, vectors), arrays(others), k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[place], prints[place], *found)], ["query_id", "print", "vec_id", "score"])

    found = map_batches(pairs.select("queries", "vectors"), search, "query_id long, print long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id", "print").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best matches of every fiftieth embedding, on components in steps of 1/256."""
    finite = "vector is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('Infinity'))"
    whole = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(finite)
    steps = whole.withColumn("vector", F.transform("vector", lambda x: F.floor(256 * x)))
    return top_inner_products(steps, F.col("vec_id") % 50 == 0)
