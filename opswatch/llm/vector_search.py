"""Exact top-k search by inner product with a pivot-distance index.

Every vector is filed under its nearest pivot and its distance from it, in
rings.  A query first looks into its own ring; the k-th best score there says
how far away a better vector can be, and by the triangle inequality only rings
that reach into that radius are searched.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opswatch.llm.common import saved

SCALE = 256
# Pivots and ring edges come from a sample of at most this many vectors; every vector is indexed.
SAMPLE_ROWS = 4_096
PIVOTS, RINGS = 16, 8
# Rings are searched in blocks of about this many vectors.
BLOCK_ROWS = 4_096
FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vectors: DataFrame, embedding: str = "embedding", scale: int = SCALE, keep: Sequence[str] = ()) -> DataFrame:
    """vec_id, the columns to keep and the vector as whole numbers, floor(scale * component); unusable vectors go."""
    whole = F.transform(embedding, lambda x: F.floor(scale * x.cast("double")))
    finite = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & F.col(embedding).isNotNull() & finite).select("vec_id", *keep, whole.alias("vector"))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def scores(queries: pd.Series, vectors: pd.Series) -> np.ndarray:
    """Inner products; in floating point where that is exact, else in whole numbers."""
    a, b = matrix(queries), matrix(vectors)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return np.stack(queries.to_numpy()).astype(np.int64) @ np.stack(vectors.to_numpy()).astype(np.int64).T


class PivotIndex:
    """Pivots, ring edges and the norm that turns inner products into distances.

    With one more component, sqrt(top - |x|^2), all vectors have the same norm,
    and the squared distance from a query is top + |q|^2 - 2 * score.
    """

    def __init__(self, sample: np.ndarray, top: float) -> None:
        self.top = top
        points = self.lifted(sample)
        chosen = [points[0]]
        nearest = np.full(len(points), np.inf)
        for _ in range(PIVOTS - 1):
            nearest = np.minimum(nearest, np.linalg.norm(points - chosen[-1], axis=1))
            chosen.append(points[nearest.argmax()])
        self.pivots = np.array(chosen)
        pivot, distance = self.nearest(points)
        cuts = np.linspace(0, 1, RINGS + 1)[1:-1]
        self.edges = np.array([np.quantile(distance[pivot == p], cuts) if (pivot == p).any() else np.zeros(RINGS - 1) for p in range(PIVOTS)])

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        room = np.maximum(self.top - (vectors**2).sum(axis=1), 0)
        return np.hstack([vectors, np.sqrt(room)[:, None]])

    def distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * points @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = self.distances(points)
        pivot = distance.argmin(axis=1)
        return pivot, distance[np.arange(len(points)), pivot]

    def ring(self, pivot: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return pivot * RINGS + (distance[:, None] > self.edges[pivot]).sum(axis=1)


def best(found: DataFrame, k: int) -> DataFrame:
    """Each query's k best vec_ids by their best score, the smaller vec_id first where scores are equal."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The k best other vectors for each vector that ``queries`` selects: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding (an array of numbers).  Components are
    turned into whole numbers, so scores are exact.  Vectors that are null,
    empty or hold a null or non-finite component take no part.  Vectors of
    different lengths are never compared; each length is searched on its own.
    Rows with the same vec_id count as one entry, whose score with another is
    the best that any of their vectors reach.  A query never finds its own
    vec_id.  With fewer than k others all are returned.
    """
    whole = whole_numbers(vectors).where(F.size("vector") > 0)
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    lengths = whole.groupBy(F.size("vector").alias("length")).agg(F.max(norm).alias("top")).orderBy("length").collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = [candidates(whole.where(F.size("vector") == row["length"]), row["top"], queries, k) for row in lengths]
    return best(reduce(DataFrame.union, found), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def candidates(whole: DataFrame, top: float, queries: Column, k: int) -> DataFrame:
    """Vectors of one length that hold the k best for each query: query_id, vec_id, score.

    ``top`` is the largest squared norm.
    """
    sample = whole.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
    index = PivotIndex(matrix(sample["vector"]), top)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                pivot, distance = index.nearest(index.lifted(matrix(batch["vector"])))
                yield batch.assign(ring=index.ring(pivot, distance), distance=distance)

    filed = saved(whole.mapInPandas(file, "vec_id long, vector array<long>, ring int, distance double"))
    # At most PIVOTS * RINGS rows.
    rings = filed.groupBy("ring").agg(F.min("distance").alias("low"), F.max("distance").alias("high"), F.count("*").alias("rows")).toPandas()
    rings["blocks"] = 1 + rings["rows"] // BLOCK_ROWS
    blocks = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(rings["ring"], rings["blocks"]) for x in pair]), F.col("ring"))
    stored = filed.select("vec_id", "vector", "ring", F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("block"))
    asked = stored.where(queries).select(F.col("vec_id").alias("query_id"), "vector", "ring", "block")

    def compare(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        held = held.sort_values("vec_id")
        own = wanted["query_id"].to_numpy()
        ids, first = np.unique(held["vec_id"].to_numpy(), return_index=True)
        parts = []
        for start in range(0, len(own), 512):
            mine = own[start : start + 512]
            score = scores(wanted["vector"].iloc[start : start + 512], held["vector"])
            if len(ids) < len(held):
                score = np.maximum.reduceat(score, first, axis=1)
            score[mine[:, None] == ids] = np.iinfo(np.int64).min
            order = np.argsort(-score.astype(np.float64), axis=1, kind="stable")[:, :k] if np.abs(score[score > np.iinfo(np.int64).min]).max(initial=0) < 2**53 else np.array([sorted(range(len(ids)), key=lambda j: (-int(s[j]), j))[:k] for s in score])
            parts.append(pd.DataFrame({"query_id": np.repeat(mine, order.shape[1]), "vec_id": ids[order].ravel(), "score": np.take_along_axis(score, order, 1).ravel()}))
        found = pd.concat(parts)
        return found[found["score"] > np.iinfo(np.int64).min]

    def search(visits: DataFrame) -> DataFrame:
        return visits.groupBy("ring", "block").cogroup(stored.groupBy("ring", "block")).applyInPandas(compare, FOUND)

    near = best(search(asked), k).where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    bounded = asked.select("query_id", "vector").join(near, "query_id", "left")

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every block of every ring that may hold a vector as good as the k-th found so far."""
        low, high, ring, parts = (rings[c].to_numpy() for c in ("low", "high", "ring", "blocks"))
        for batch in batches:
            if batch.empty:
                continue
            query = matrix(batch["vector"])
            distance = index.distances(np.hstack([query, np.zeros((len(query), 1))]))[:, ring // RINGS]
            gap = np.maximum(np.maximum(distance - high, low - distance), 0)
            radius = index.top + (query**2).sum(axis=1) - 2 * batch["bound"].astype(np.float64).to_numpy()
            row, at = np.nonzero(~(gap**2 > radius[:, None] * (1 + 1e-9) + 1e-3))
            row, block = np.repeat(row, parts[at]), np.concatenate([np.arange(parts[a]) for a in at]) if len(at) else at
            yield batch.iloc[row][["query_id", "vector"]].assign(ring=np.repeat(ring[at], parts[at]), block=block)

    visits = bounded.mapInPandas(expand, "query_id long, vector array<long>, ring int, block int")
    return search(visits)
