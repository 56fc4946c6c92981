"""A Merkle tree over the rows of a table, with a witness for every row."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored

#: Levels of the tree that one task builds, over blocks of 4096 aligned rows.
LEVELS = 12
BLOCK = 1 << LEVELS
SIBLINGS = "array<struct<left:boolean,digest:binary>>"


def row_digest(*values: Column) -> Column:
    """SHA-256, in lower-case hex, of some values of a row: for each its length in
    UTF-8 bytes, a colon and its text, or a minus sign for a null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def _digest(*nodes: bytes) -> bytes:
    return hashlib.sha256("".join(n.hex() for n in nodes).encode()).digest()


class Appender:
    """Appends leaves to a Merkle tree and keeps a witness for each.

    Complete subtrees wait for their right sibling.  Until it comes, their leaves
    have partial witnesses: the siblings met so far.  When it is complete, the
    witnesses of both sides grow by one and the two become one subtree.
    """

    def __init__(self) -> None:
        self.witnesses: list[list] = []
        self._open: list[tuple[int, int, bytes]] = []  # level, first leaf, digest

    def _pair(self, first: int, digest: bytes) -> tuple[int, bytes]:
        _, start, left = self._open.pop()
        for leaf in range(start, first):
            self.witnesses[leaf].append({"left": False, "digest": digest})
        for leaf in range(first, len(self.witnesses)):
            self.witnesses[leaf].append({"left": True, "digest": left})
        return start, _digest(left, digest)

    def append(self, digest: bytes) -> None:
        level, first = 0, len(self.witnesses)
        self.witnesses.append([])
        while self._open and self._open[-1][0] == level:
            first, digest = self._pair(first, digest)
            level += 1
        self._open.append((level, first, digest))

    def close(self, levels: int = 0) -> bytes:
        """The root, at least ``levels`` above the leaves.  The last node of a
        level that has no sibling is hashed alone."""
        level, first, digest = self._open.pop()
        while self._open or level < levels:
            if self._open and self._open[-1][0] == level:
                first, digest = self._pair(first, digest)
            else:
                for leaf in range(first, len(self.witnesses)):
                    self.witnesses[leaf].append({"left": False, "digest": None})
                digest = _digest(digest)
            level += 1
        return digest


def _placed(rows: DataFrame) -> DataFrame:
    """Number the rows of each tree from 0 in ``order``, and add its size.  Rows are
    sorted in ranges, so a tree may be spread over many tasks."""
    ordered = stored(rows.repartitionByRange("tree", "order", "digest").sortWithinPartitions("tree", "order", "digest")
                     .withColumn("range", F.spark_partition_id()).withColumn("turn", F.monotonically_increasing_id()), "ordered")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ordered.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("turn").alias("first"))
              .select("tree", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(tree).alias("size")))
    return (ordered.join(starts, ["tree", "range"])
            .select("tree", "rest", "digest", "size", (F.col("turn") + F.col("shift")).alias("place")))


def _grown(nodes: DataFrame, largest: int) -> DataFrame:
    """Append the nodes of each tree in blocks, then the roots of the blocks in
    the same way, until each tree has one root.  Adds ``siblings`` and ``root``."""
    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree = Appender()
        for digest in table["digest"].to_pylist():
            tree.append(digest)
        root = tree.close(LEVELS if table["size"][0].as_py() > BLOCK else 0)
        kind = pa.list_(pa.struct([("left", pa.bool_()), ("digest", pa.binary())]))
        return (table.drop_columns(["block"]).append_column("siblings", pa.array(tree.witnesses, kind))
                .append_column("root", pa.array([root] * table.num_rows, pa.binary())))

    schema = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
    block = F.shiftright("place", LEVELS)
    done = stored(nodes.withColumn("block", block).groupBy("tree", "block")
                  .applyInArrow(grow, f"{schema}, siblings {SIBLINGS}, root binary"), "tree", compression="zstd")
    if largest <= BLOCK:
        return done
    above = _grown(done.filter(F.col("place") % BLOCK == 0)
                   .select("tree", F.lit(0).alias("rest"), F.col("root").alias("digest"),
                           F.ceil(F.col("size") / BLOCK).alias("size"), block.alias("place")), -(-largest // BLOCK))
    above = above.select("tree", F.col("place").alias("block"), F.col("siblings").alias("more"), F.col("root").alias("top"))
    return (done.withColumn("block", block).join(above, ["tree", "block"])
            .select(*nodes.columns, F.concat("siblings", "more").alias("siblings"), F.col("top").alias("root")))


def _trees(rows: DataFrame) -> DataFrame:
    placed = _placed(rows)
    return _grown(placed, placed.agg(F.max("size")).first()[0] or 0)


def build_manifest(rows: DataFrame, leaf: Column, key: str = "doc_id", group: str = "lang",
                   keep: list[str] | None = None) -> DataFrame:
    """Merkle trees over the rows of each group, and one over their roots.

    ``leaf`` is the digest of a row (:func:`row_digest`).  In each group, rows stand in
    the order of their keys, nulls first and equal keys by digest.  While a level has
    more than one node, every two make one of the next; a last one without a sibling
    is hashed alone.  The roots of the groups (null first, then by UTF-8 bytes)
    make the last tree in the same way.  Returns key, ``leaf``, ``subroot`` (of the
    group), ``root`` and ``siblings``: what :func:`folded_root` takes to find the
    root from the row alone.  Columns in ``keep`` come along.  No rows give no rows.
    """
    leaves = _trees(rows.select(
        F.struct(F.col(group).alias("group")).alias("tree"), F.col(key).alias("order"), F.unhex(leaf).alias("digest"),
        F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(keep or [])]).alias("rest")))
    groups = leaves.filter("place = 0").select(
        F.struct(F.lit(0).alias("group")).alias("tree"), F.col("tree").alias("order"), F.col("root").alias("digest"),
        F.col("tree").alias("rest"))
    tops = _trees(groups).select(F.col("rest").alias("tree"), F.col("siblings").alias("more"), F.col("root").alias("top"))
    return leaves.join(tops, "tree").select(
        F.col("rest.key").alias(key), F.lower(F.hex("digest")).alias("leaf"), F.lower(F.hex("root")).alias("subroot"),
        F.lower(F.hex("top")).alias("root"), F.concat("siblings", "more").alias("siblings"),
        *[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(keep or [])])


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a row's digest and its siblings lead to."""
    def up(node: Column, sibling: Column) -> Column:
        other = F.coalesce(F.lower(F.hex(sibling["digest"])), F.lit(""))
        return F.sha2(F.when(sibling["left"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(siblings, leaf, up)


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings of a row, from its level up to the root."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.lower(F.hex(s["digest"]))), ""), 256)
