"""Nearest neighbours by cosine: found with cross-polytope hashing, or exactly
by comparing each query with all vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored

#: Hash tables, each with a pseudo-rotation of its own.
TABLES = 16
#: Part of all buckets that a query looks into.
PROBED = 1 / 16
#: Pieces into which the exact search deals vectors at least.
PIECES = 128
#: Vectors, and queries, that meet in one group; more make more groups.
GROUP_ROWS = 16_384


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of rows whose length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def axis_count(width: int) -> int:
    """Signed axes of the space in which vectors of a width are rotated."""
    return 2 << max(width - 1, 0).bit_length()


def projections(vectors: np.ndarray, table: int) -> np.ndarray:
    """How far each row lies along each signed axis after the table's
    pseudo-rotation: three rounds of random signs and a Hadamard transform."""
    x = np.zeros((len(vectors), axis_count(vectors.shape[1]) // 2))
    x[:, : vectors.shape[1]] = vectors
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, x.shape[1])):
        x = hadamard(x * signs)
    return np.concatenate([x, -x], 1)


def home_buckets(vectors: np.ndarray) -> np.ndarray:
    """The bucket of each row in every table: that of its nearest signed axis."""
    axes = axis_count(vectors.shape[1])
    return np.stack([projections(vectors, t).argmax(1) + t * axes for t in range(TABLES)], 1)


def probed_buckets(vectors: np.ndarray) -> np.ndarray:
    """The buckets each row looks into: those of the nearest axes of all tables."""
    along = np.concatenate([projections(vectors, t) for t in range(TABLES)], 1)
    probes = int(np.ceil(along.shape[1] * PROBED))
    return np.argpartition(-along, probes - 1, 1)[:, :probes]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _in_buckets(df: DataFrame, choose) -> DataFrame:
    """One row (id, vector, bucket) for each bucket that ``choose`` names."""
    kind = df.schema["vector"].dataType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                chosen = choose(_matrix(rows.column("vector")))
                ends = np.arange(len(chosen) + 1, dtype=np.int32) * chosen.shape[1]
                lists = pa.ListArray.from_arrays(ends, pa.array(chosen.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], ["id", "vector", "buckets"])

    return (df.mapInArrow(add, f"id long, vector {kind}, buckets array<int>")
            .select("id", "vector", F.explode("buckets").alias("bucket")))


def _usable(vectors: DataFrame, is_query: Column, k: int, key: str,
            vector: str) -> tuple[DataFrame, DataFrame, int, int]:
    """Groups of equal vectors (vector, id, members), queries (id, vector), and
    how many rows and queries take part."""
    single = vectors.schema[vector].dataType.simpleString() == "array<float>"
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    given = vectors.select(F.col(key).cast("long").alias("id"),
                           F.col(vector).cast("array<float>" if single else "array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"))
    usable = given.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    widths = (usable.groupBy(F.size("vector").alias("width"))
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries"))
              .orderBy(F.desc("rows"), "width").first())
    width, rows, asking = widths or (1, 0, 0)
    usable = usable.filter(F.size("vector") == width)
    order = Window.partitionBy("vector").orderBy("id")
    small = (usable.select("id", "vector").distinct().withColumn("n", F.row_number().over(order))
             .filter(F.col("n") <= k + 1))
    groups = small.groupBy("vector").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("members"))
    return groups, usable.filter("is_query").select("id", "vector").distinct(), rows, asking


def _score(index: DataFrame, queries: DataFrame, place: list[str], k: int) -> DataFrame:
    """Score queries against all vectors that share their ``place``: the
    nearest k + 1 (query_id, id, score) of each query."""
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def score(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return schema.empty_table()
        q, x = _matrix(asked["vector"]), _matrix(held["vector"])
        q_ids, x_ids = asked["id"].to_numpy(), held["id"].to_numpy()
        q_norm, x_norm = np.sqrt((q * q).sum(1)), np.sqrt((x * x).sum(1))
        most, out = min(2 * k + 2, len(x)), []
        for at in range(0, len(q), 1024):
            rough = (q[at : at + 1024] @ x.T) / x_norm
            top = np.argpartition(-rough, most - 1, 1)[:, :most]
            row = np.repeat(np.arange(at, at + len(rough)), most)
            top = top.ravel()
            # Row by row, so that a pair has the same score in every group.
            exact = (q[row] * x[top]).sum(1) / (q_norm[row] * x_norm[top])
            out.append((q_ids[row], x_ids[top], exact))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], schema=schema)

    found = (queries.groupBy(place).cogroup(index.groupBy(place))
             .applyInArrow(score, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).drop("n"))


def _dealt(n: Column) -> Column:
    return F.pmod(F.xxhash64("id"), n)


def _each(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))


def _score_all(groups: DataFrame, queries: DataFrame, rows: int, asking: int, k: int) -> DataFrame:
    """Score queries against all vectors: a hash deals vectors to pieces and
    queries to rounds, and each pair of a piece and a round is one group."""
    pieces = F.lit(max(PIECES, -(-rows // GROUP_ROWS))).cast("long")
    rounds = F.lit(max(1, -(-asking // GROUP_ROWS))).cast("long")
    return _score(groups.select("id", "vector", _dealt(pieces).alias("piece"), _each(rounds).alias("round")),
                  queries.select("id", "vector", _each(pieces).alias("piece"), _dealt(rounds).alias("round")),
                  ["piece", "round"], k)


def _score_buckets(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Score queries against all vectors of the buckets they look into.  Large
    buckets are dealt to pieces and rounds like a whole table."""
    parts = F.ceil(F.count(F.lit(1)) / GROUP_ROWS)
    # At most one row for each bucket, and the width alone sets how many there are.
    sizes = F.broadcast(index.groupBy("bucket").agg(parts.alias("pieces"))
                        .join(queries.groupBy("bucket").agg(parts.alias("rounds")), "bucket"))
    pieces, rounds = F.col("pieces"), F.col("rounds")
    return _score(index.join(sizes, "bucket").select("id", "vector", "bucket", _dealt(pieces).alias("piece"), _each(rounds).alias("round")),
                  queries.join(sizes, "bucket").select("id", "vector", "bucket", _each(pieces).alias("piece"), _dealt(rounds).alias("round")),
                  ["bucket", "piece", "round"], k)


def _others(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs with every member of the groups found, but for the query itself."""
    return (pairs.join(groups.select("id", "members"), "id")
            .select("query_id", F.explode("members").alias("other"), "score").filter("other != query_id"))


def _ranked(found: DataFrame, k: int, key: str) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "other")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("other").alias(key), "score"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The k nearest other rows of each query row by cosine.

    Returns ``query_id``, ``rank`` from 1, key and ``score``; ties go to the
    smaller key.  Every query is compared with all vectors, whatever the size
    of the table, so this also measures what :func:`hashed_neighbours` finds.

    Rows whose key is null, or whose vector is null, zero, holds a null or
    non-finite component or hasn't the most common length, take no part.
    Repeated rows count once.  Equal vectors are scored once, and each such
    group stands for its k + 1 smallest keys; no others can be among the k.
    """
    groups, queries, rows, asking = _usable(vectors, is_query, k, key, vector)
    return _ranked(_others(_score_all(groups, queries, rows, asking, k), groups), k, key)


def hashed_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                      vector: str = "embedding") -> DataFrame:
    """The k nearest other rows of each query row by cosine, as far as found.

    Takes and returns what :func:`nearest_neighbours` does, with true scores,
    but may miss a few neighbours.  Each of ``TABLES`` hash tables puts a
    vector in the bucket of its nearest signed axis.  A query looks into the
    ``PROBED`` part of all buckets, those whose axes are nearest to it, and is
    scored against all vectors there.  One that meets fewer than k others, as
    happens in tiny tables, is compared with every vector.  Tables, buckets and
    probes are the same for any number of vectors.
    """
    groups, queries, rows, asking = _usable(vectors, is_query, k, key, vector)
    groups = stored(groups, "neighbours")
    index = _in_buckets(groups.select("id", "vector"), home_buckets)
    found = stored(_others(_score_buckets(index, _in_buckets(queries, probed_buckets), k), groups), "neighbours")
    enough = found.groupBy("query_id").count().filter(F.col("count") >= k)
    short = queries.join(enough, F.col("id") == F.col("query_id"), "left_anti")
    if short.head(1):
        rest = _others(_score_all(groups, short, rows, asking, k), groups)
        found = found.join(enough, "query_id", "left_semi").unionByName(rest)
    return _ranked(found, k, key)
