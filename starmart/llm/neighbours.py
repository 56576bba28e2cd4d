"""Approximate nearest neighbours by learned partitions.

On a sample, the graph of nearest neighbours is cut into parts of equal size
that keep neighbours together, and a small network learns in which parts the
neighbours of a vector lie. The network then places every vector in its most
probable part and sends each query to the several most probable ones, where
all vectors are ranked by their exact inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored

BLOCK_ROWS = 20_000  # vectors, or queries, that one task ranks together
BLOCK_QUERIES = 200  # sampled vectors compared with the whole sample at once; bounds the memory that training takes


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer; ``probes`` parts are searched for each query."""
    mean: np.ndarray
    scale: float
    hidden: np.ndarray
    out: np.ndarray
    probes: int

    def parts(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, the best first."""
        x = (vectors - self.mean) * self.scale
        odds = _layer(np.maximum(_layer(x, self.hidden), 0), self.out)
        return np.argsort(-odds, axis=1, kind="stable")[:, :count]


def _layer(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def _neighbours(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k others with the largest inner product, for every vector, in blocks."""
    out = []
    for at in range(0, len(vectors), BLOCK_QUERIES):
        near = vectors[at:at + BLOCK_QUERIES] @ vectors.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        out.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def cut_graph(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15, seed: int = 7) -> np.ndarray:
    """A part for every vector: near-equal sizes, with as many graph edges inside parts as a local search finds.

    It starts from balanced clusters around sampled vectors. In each round the
    vectors, those with the clearest preference first, choose the part that
    holds most of their neighbours, either way of the edge, among parts with room.
    """
    rng = np.random.default_rng(seed)
    n, room = len(vectors), int(np.ceil(1.05 * len(vectors) / parts))
    source, target = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    wish = vectors @ vectors[rng.choice(n, parts, replace=False)].T
    part = np.zeros(n, dtype=np.int64)
    for turn in range(rounds):
        if turn:
            wish = np.bincount(np.r_[source * parts + part[target], target * parts + part[source]],
                               minlength=n * parts).reshape(n, parts) + 0.5 * (np.arange(parts) == part[:, None])
        best = np.argsort(-wish, axis=1, kind="stable")
        top = np.partition(wish, parts - 2, axis=1)[:, -2:] if parts > 1 else np.zeros((n, 2))
        free = np.full(parts, room)
        for i in np.argsort(top.min(axis=1) - top.max(axis=1), kind="stable"):
            part[i] = next(p for p in best[i] if free[p])
            free[part[i]] -= 1
    return part


def fit_router(vectors: np.ndarray, parts: int, k: int, recall: float, hidden: int = 128, epochs: int = 60,
               seed: int = 7) -> Router:
    """Train on sampled vectors; probes are the fewest that find ``recall`` of their k neighbours in the sample."""
    rng = np.random.default_rng(seed)
    mean, dims = vectors.mean(axis=0), vectors.shape[1]
    scale = 1 / max(float(vectors.std()), 1e-30)
    k = min(k, len(vectors) - 1)
    graph = _neighbours(vectors, k)
    part = cut_graph(vectors, graph, parts)
    n = len(vectors)
    share = np.bincount(np.repeat(np.arange(n), k) * parts + part[graph].ravel(), minlength=n * parts).reshape(n, parts) / k
    aim = 0.5 * share + 0.5 * (np.arange(parts) == part[:, None])
    x = (vectors - mean) * scale
    layers = [rng.normal(0, np.sqrt(2 / dims), (dims + 1, hidden)), rng.normal(0, np.sqrt(1 / hidden), (hidden + 1, parts))]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for epoch in range(epochs):
        rate = 3e-3 * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(n), max(1, n // 256)):
            step += 1
            inner = _layer(x[rows], layers[0])
            active = np.maximum(inner, 0)
            odds = _layer(active, layers[1])
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - aim[rows]) / len(rows)
            back = (error @ layers[1][:-1].T) * (inner > 0)
            slopes = [np.vstack([x[rows].T @ back, back.sum(axis=0)]), np.vstack([active.T @ error, error.sum(axis=0)])]
            for w, g, m, v in zip(layers, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * ((m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8) + 1e-4 * w)
    router = Router(mean, scale, *layers, probes=parts)
    ranked = router.parts(vectors, parts)
    place = np.argsort(ranked, axis=1)  # at which probe each part is searched
    found_at = np.take_along_axis(place, ranked[graph, 0], axis=1)
    reached = np.cumsum(np.bincount(found_at.ravel(), minlength=parts)) / found_at.size
    return Router(mean, scale, *layers, probes=int(np.searchsorted(reached, recall) + 1))


def _usable(vector: Column) -> Column:
    """Vectors without null or non-finite components that are not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _rank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Each query's k nearest rows other than itself: exact scores in double precision, ties to smaller ids."""
    out: list[list] = [[], [], []]
    if len(queries) and len(rows):
        ids = rows["id"].to_numpy()
        vectors, wanted = _matrix(rows["vector"].combine_chunks()), _matrix(queries["wanted"].combine_chunks())
        for at in range(0, len(wanted), 500):
            for query, vector, near in zip(queries["query"].to_numpy()[at:at + 500], wanted[at:at + 500],
                                           wanted[at:at + 500] @ vectors.T):
                near[ids == query] = -np.inf
                kth = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                slack = 1e-12 * np.abs(vectors).max() * np.abs(vector).sum()
                some = np.flatnonzero((near >= kth - slack) & (near > -np.inf))
                exact = (vectors[some] * vector).sum(axis=1)  # one order of summation, so copies tie exactly
                best = np.lexsort((ids[some], -exact))[:k]
                for column, values in zip(out, (np.full(len(best), query), ids[some][best], exact[best])):
                    column.append(values)
    kinds = (np.int64, np.int64, np.float64)
    return pa.table([np.concatenate([np.zeros(0, kind), *c]) for c, kind in zip(out, kinds)],
                    names=["query_id", "vec_id", "score"])


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 20, parts: int = 32,
                       recall: float = 0.97, sample_rows: int = 8_000, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query, by inner product.

    The partitions are learned on about ``sample_rows`` vectors; every vector
    is placed and searched. Ids are integers. Vectors that are null, zero, or
    hold null or non-finite components take no part, nor do those of another
    length than most. A query with fewer than k others gets them all, and an
    id that occurs more than once is returned once. Extra columns are ignored.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("asks")).where(_usable(F.col("vector")) & F.col("id").isNotNull())
    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == lengths["size"])
    share = min(1.0, sample_rows / lengths["count"])
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(share * (1 << 30))).select("vector").toArrow()
    known = _matrix(sample["vector"].combine_chunks()) if len(sample) else np.zeros((0, lengths["size"]))
    parts = max(1, min(parts, len(known) // 50))
    router = fit_router(known, parts, k, recall) if parts > 1 else None
    shared = spark.sparkContext.broadcast(router)
    probes = router.probes if router else 1

    @F.arrow_udf("array<int>")
    def route(values: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array([[0]] * len(values), pa.list_(pa.int32()))
        return pa.array(list(shared.value.parts(_matrix(values), probes).astype(np.int32)), pa.list_(pa.int32()))

    placed = stored(spark, usable.withColumn("parts", route("vector")), "placed-vectors")
    rows = placed.select("id", "vector", F.element_at("parts", 1).alias("part"))
    asked = placed.where("asks").select(F.col("id").alias("query"), F.col("vector").alias("wanted"),
                                        F.explode("parts").alias("part"))
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    sizes = F.broadcast(blocks(rows, "row_blocks").join(blocks(asked, "query_blocks"), "part"))  # a row for each part
    own = lambda key, name: F.pmod(F.xxhash64(key), F.col(name)).cast("int")
    each = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    rows = rows.join(sizes, "part").withColumn("a", own("id", "row_blocks")).withColumn("b", each("query_blocks"))
    asked = asked.join(sizes, "part").withColumn("b", own("query", "query_blocks")).withColumn("a", each("row_blocks"))
    keys = ["part", "a", "b"]
    found = (asked.select(*keys, "query", "wanted").groupBy(*keys).cogroup(rows.select(*keys, "id", "vector").groupBy(*keys))
             .applyInArrow(lambda queries, near: _rank(queries, near, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
