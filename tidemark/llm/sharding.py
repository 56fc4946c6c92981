"""Placing rows in shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column, shards: int, start: Column | None = None) -> Column:
    """The shard in ``0 .. shards-1`` of a key, by jump consistent hashing.

    A key sits in shard 0 and jumps forward: from shard b to
    ``floor((b + 1) / u)``, with u in (0, 1] drawn from the key and b alone.
    It stays at the last shard below ``shards``.  So one more shard takes an
    even part of the keys, each into itself, and moves no other key.  No table
    of shards is kept.  ``start`` continues from a placement in fewer shards.
    Keys that are null share a shard.
    """
    def jump(shard: Column, _: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 1) / F.lit(float(1 << 53))
        target = F.floor((shard + 1) / u)
        return F.when(target < shards, target.cast("int")).otherwise(shard)

    return F.aggregate(F.sequence(F.lit(1), F.lit(max(shards - 1, 1))),
                       F.coalesce(start, F.lit(0)) if start is not None else F.lit(0), jump)


def number_rows(df: DataFrame, group: str, order: list[str], name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in no set order.

    Rows of a group are spread over as many blocks as there are shuffle
    partitions, by a hash of ``order``; a block starts where the blocks before
    it end.  No task holds a whole group, however large.  Rows equal in all of
    ``order`` share a block.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block, rank, first = f"{name}__block", f"{name}__rank", f"{name}__first"
    df = df.withColumn(block, F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(group, block).count()
              .select(F.col(group).alias(f"{name}__group"), F.col(block).alias(f"{name}__of"),
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first)))
    ranked = df.withColumn(rank, F.row_number().over(Window.partitionBy(group, block).orderBy(*order)))
    return (ranked.join(starts, F.col(group).eqNullSafe(F.col(f"{name}__group")) & (F.col(block) == F.col(f"{name}__of")))
            .withColumn(name, F.col(first) + F.col(rank) - 1)
            .drop(block, rank, first, f"{name}__group", f"{name}__of"))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row in one of ``shards`` shards by its key.

    Returns key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``
    (of the UTF-8 bytes), ``shard``, ``slot`` (gapless from 0 in each shard)
    and ``grown_shard``, the shard when there is one more.  A null text has no
    bytes; rows with a null key share a shard; repeated rows are all kept.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"))
    placed = placed.withColumn("grown_shard", jump_shard(F.col(key), shards + 1, F.col("shard")))
    return number_rows(placed, "shard", [key, "size", "text_crc32"])
