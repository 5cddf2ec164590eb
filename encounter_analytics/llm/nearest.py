"""Approximate nearest neighbours by inner product, with cross-polytope hashing.

Vectors are turned by fast pseudo-rotations (random signs, then a Hadamard transform, three
times). A vector's hash is the signed axis it then lies closest to. Several tables use different
rotations, and a query looks into the buckets of its closest few axes in each. Every vector
found there is ranked by the exact inner product on the original vectors.

Inner products over vectors of different length become angles by adding one coordinate to the
candidates that makes them all equally long.

No bucket is capped. A large bucket is cut into blocks, and blocks of queries meet blocks of
candidates as matrices, so no task holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encounter_analytics.workspace import new_run_dir

from .components import written

TABLES = 12
AXES = 16
PROBES = 4
CANDIDATE_BLOCK = 8_000
QUERY_BLOCK = 2_000
NEIGHBOURS = 20


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotate(rows: np.ndarray, table: int) -> np.ndarray:
    """The first coordinates of the rows after the table's pseudo-rotation."""
    size = 1 << (rows.shape[1] - 1).bit_length()
    size = max(size, AXES)
    out = np.zeros((len(rows), size))
    out[:, : rows.shape[1]] = rows
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        out *= sign
        half = 1
        while half < size:
            pairs = out.reshape(len(rows), -1, 2, half)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
            out = out.reshape(len(rows), size)
            half *= 2
        out /= math.sqrt(size)
    return out[:, :AXES]


def hasher(longest: float, probes: int, query: bool) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds ``buckets``: for each table, the ``probes`` signed axes closest to the vector."""

    def add_buckets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            rows = np.stack(batch["vector"].to_numpy()).astype(float)
            lengths = np.linalg.norm(rows, axis=1, keepdims=True)
            if query:
                rows = np.hstack((rows / lengths, np.zeros_like(lengths)))
            else:
                rows = np.hstack((rows / longest, np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))))
            found = []
            for table in range(TABLES):
                near = rotate(rows, table)
                signed = np.hstack((near, -near))
                found.append(np.argsort(-signed, axis=1, kind="stable")[:, :probes] + table * 2 * AXES)
            yield batch.assign(buckets=list(np.hstack(found).astype("int32")))

    return add_buckets


def best_in_blocks(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Ranks one block of candidates for one block of queries by exact inner product."""

    def rank(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(candidates):
            ids, query_ids = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            vectors = np.stack(candidates["vector"].to_numpy()).astype(float)
            asked = np.stack(queries["vector"].to_numpy()).astype(float)
            for query_id, query, near in zip(query_ids, asked, asked @ vectors.T):
                near[ids == query_id] = -np.inf
                # The product of matrices may round equal vectors differently; the sums below do not.
                least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                rows = np.flatnonzero((near >= least - 1e-9 * (1 + abs(least))) & (near > -np.inf))
                scores = (vectors[rows] * query).sum(axis=1)
                order = np.lexsort((ids[rows], -scores))[:k]
                out["query_id"].append(np.full(len(order), query_id))
                out["vec_id"].append(ids[rows][order])
                out["score"].append(scores[order])
        return pd.DataFrame({c: np.concatenate(v) if v else [] for c, v in out.items()})

    return rank


def compare_buckets(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The best ``k`` candidates of each query in every pair of blocks: query_id, vec_id, score.

    Both sides have vec_id, vector and bucket, and meet where they share a bucket.
    """

    def blocks(side: DataFrame, name: str, most: int) -> DataFrame:
        return side.groupBy("bucket").agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    # One row per bucket: at most tables x 2 x axes rows, whatever the input.
    cuts = blocks(candidates, "parts", CANDIDATE_BLOCK).join(blocks(queries, "turns", QUERY_BLOCK), "bucket")

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    cuts = F.broadcast(cuts)
    left = queries.join(cuts, "bucket").withColumn("turn", own("turns")).withColumn("part", every("parts"))
    right = candidates.join(cuts, "bucket").withColumn("part", own("parts")).withColumn("turn", every("turns"))
    keys = ("bucket", "part", "turn")
    return (
        left.select(*keys, "vec_id", "vector")
        .groupBy(*keys)
        .cogroup(right.select(*keys, "vec_id", "vector").groupBy(*keys))
        .applyInPandas(best_in_blocks(k), "query_id long, vec_id long, score double")
    )


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest other rows of every query row: query_id, rank, vec_id, score.

    ``vectors`` needs vec_id and embedding; ``is_query`` is a condition on vec_id. Ties go to the
    smaller vec_id. Unusable vectors, and those that are not as long as the longest, take no part. A
    vec_id that occurs in several rows with one vector counts once.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    size, longest = rows.agg(F.max(F.size("vector")), F.max(norm)).first()
    rows = rows.where(F.size("vector") == (size or 0))
    kind = dict(rows.dtypes)["vector"]
    schema = f"vec_id long, vector {kind}, buckets array<int>"

    def in_buckets(side: DataFrame, probes: int, query: bool) -> DataFrame:
        hashed = side.mapInPandas(hasher(longest or 1.0, probes, query), schema)
        return hashed.select("vec_id", "vector", F.explode("buckets").alias("bucket"))

    candidates, queries = in_buckets(rows, 1, False), in_buckets(rows.where(is_query), probes, True)

    folder = new_run_dir(vectors.sparkSession, "nearest")
    found = written(compare_buckets(queries, candidates, k), f"{folder}/found")
    # Queries that met fewer than k others in their buckets are compared with all rows.
    full = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= k)
    short = rows.where(is_query).join(full.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    short = written(short, f"{folder}/short")
    if not short.isEmpty():
        found = found.union(compare_buckets(short.withColumn("bucket", F.lit(0)), rows.withColumn("bucket", F.lit(0)), k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of the embeddings table, among all rows."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
