"""Exact search for the vectors with the highest inner products, by Fagin's threshold algorithm.

The candidates are dealt into blocks. Each block keeps one list per dimension
with its rows sorted by their value there. A query reads all lists in parallel,
each from the end that suits the sign of its own component, and scores every row
that it meets. No row further on can score more than the values just read would
together, so the search of a block ends as soon as that bound is below the
k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilkit.operators.components import checkpointed

EXACT = 2**53  # sums of whole numbers below this are exact in doubles


class SortedLists:
    """A block of candidates with one sorted list of rows per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.rising, axis=0)
        self.largest = np.abs(vectors).max(axis=0)

    def top(self, query_id: int, query: np.ndarray, k: int, depth: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best rows other than the query's own; ties go to smaller ids."""
        n = len(self.ids)
        if np.abs(query) @ self.largest >= EXACT:  # whole numbers of any size, at the cost of speed
            scores = self.vectors.astype(np.int64).astype(object) @ query.astype(np.int64).astype(object)
            return self._best(np.arange(n), scores, query_id, k)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        rows, scores, seen = np.empty(0, np.int64), np.empty(0), np.zeros(n, bool)
        start = 0
        while True:
            end = min(start + depth, n)
            met = np.zeros(n, bool)
            met[self.rising[n - end:n - start, up]] = True
            met[self.rising[start:end, down]] = True
            if end == n:  # dimensions in which the query is zero have no list to read
                met[:] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            rows, scores = np.append(rows, new), np.append(scores, self.vectors[new] @ query)
            others = scores[self.ids[rows] != query_id]
            if end == n:
                return self._best(rows, scores, query_id, k)
            bound = self.values[n - end, up] @ query[up] + self.values[end - 1, down] @ query[down]
            # an equal score could still belong to a smaller id
            if len(others) >= k and np.partition(others, -k)[-k] > bound:
                return self._best(rows, scores, query_id, k)
            start, depth = end, depth * 4

    def _best(self, rows: np.ndarray, scores: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        ids = self.ids[rows]
        keep = ids != query_id
        ids, scores = ids[keep], scores[keep]
        if len(scores) > k and scores.dtype != object:
            near = scores >= np.partition(scores, -k)[-k]
            ids, scores = ids[near], scores[near]
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best]


def _search(k: int):
    """Search one block after another; the rows of a block's candidates come before its queries."""

    def vectors(batch: pa.RecordBatch) -> np.ndarray:
        flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(len(batch), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, parts, lists = None, [], [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "dims", "is_query")])
            cuts = [0, *(np.flatnonzero((np.diff(keys, axis=1) != 0).any(axis=0)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part, (block, dims, is_query) = batch.slice(start, end - start), keys[:, start].tolist()
                if (block, dims) != current:
                    current, ids, parts, lists = (block, dims), [], [], None
                if not is_query:
                    ids.append(part.column("id").to_numpy())
                    parts.append(vectors(part))
                    continue
                if lists is None and parts:
                    lists, parts = SortedLists(np.concatenate(ids), np.concatenate(parts)), []
                if lists is None:
                    continue
                queries = part.column("id").to_numpy()
                found = [lists.top(q, v, k) for q, v in zip(queries.tolist(), vectors(part))]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(queries, [len(f[0]) for f in found]),
                    "id": np.concatenate([f[0] for f in found]),
                    "score": np.concatenate([f[1] for f in found]).astype(np.int64)})

    return search


def whole_vectors(vectors: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down, as doubles; null unless all components are finite numbers."""
    usable = ~F.exists(vectors, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))) & (F.size(vectors) > 0)
    return F.when(usable, F.transform(vectors, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, max_block_rows: int = 50_000,
          id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """The k best other rows of every query, by the inner product of whole-numbered vectors.

    Vectors are arrays of doubles that hold whole numbers, each below 2**63.
    Rows with a null id or vector take no part. Of rows that repeat an id the
    greatest vector counts. Vectors are compared with those of equal length.

    Candidates are dealt into blocks of at most about ``max_block_rows``, one
    task each. Queries pass through every block and are never held together.

    Returns:
        query_id, rank from 1, id and score. Fewer than k rows where there are no more.
    """
    rows = checkpointed(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
                        .where("id is not null and vector is not null").groupBy("id").agg(F.max(F.struct("vector", "asks")).alias("r"))
                        .select("id", "r.vector", F.size("r.vector").alias("dims"), "r.asks"))
    spark = vectors.sparkSession
    blocks = max(-(-rows.count() // max_block_rows), 2 * spark.sparkContext.defaultParallelism)
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    candidates = rows.select(own.alias("block"), "dims", F.lit(0).alias("is_query"), "id", "vector")
    queries = rows.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "dims",
                                        F.lit(1).alias("is_query"), "id", "vector")
    found = (candidates.union(queries).repartitionById(blocks, "block").sortWithinPartitions("block", "dims", "is_query")
             .mapInArrow(_search(k), "query_id long, id long, score long"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id", "score"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "b"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "b.id", "b.score"))
