"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 64


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words that each source should give: (source, source_size, target).

    Sources in code point order, null last, take ``weights`` in turn and
    divide ``share`` times all words by weight.  No source gives more than
    ``most`` times its words; what is over goes to the others by weight, until
    none is above.  With sources sorted by size for their weight, those that
    reach their limit come first, so two running sums find the level.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    limited = per_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # The level rises while sources reach their limit and falls after that.
    levels = limited.withColumn("level", (everything * share - before) / left)
    level = F.max("level").over(Window.orderBy("source").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.least(F.col("limit"), level * F.col("weight")).alias("target"))


def _duel(state: Column, item: Column) -> Column:
    """Move words between the carried row and the next until the part of one
    of them is 0 or 1.  The direction is drawn so that each part keeps its
    expected value; the words taken in all stay the same."""
    a, b = state["carry"], item
    ratio = b["size"] / a["size"]
    up = F.least(1 - a["part"], b["part"] * ratio)
    down = F.least(a["part"], (1 - b["part"]) * ratio)
    draw = F.shiftrightunsigned(F.xxhash64(a["key"], b["key"]), 11) / F.lit(float(1 << 53))
    change = F.when(draw * (up + down) < down, up).otherwise(-down)
    settled = lambda p: F.when(p < 1e-9, F.lit(0.0)).when(p > 1 - 1e-9, F.lit(1.0)).otherwise(p)
    moved = lambda row, part: F.struct(row["id"].alias("id"), row["size"].alias("size"),
                                       row["key"].alias("key"), settled(part).alias("part"))
    pair = F.array(moved(a, a["part"] + change), moved(b, b["part"] - change / ratio))
    # The row that is still open is carried on; both may be settled.
    open_row = F.when((pair[0]["part"] > 0) & (pair[0]["part"] < 1), pair[0]).otherwise(pair[1])
    done = F.when((pair[0]["part"] > 0) & (pair[0]["part"] < 1), pair[1]).otherwise(pair[0])
    return F.struct(open_row.alias("carry"), F.concat(state["done"], F.array(done)).alias("done"))


def _round_groups(rows: DataFrame) -> DataFrame:
    """One level of the tree: group rows of a source by hash, largest first,
    and settle all but at most one row of each group."""
    item = F.struct((-F.col("size")).alias("order"), "key", "id", "size", "part")
    grouped = rows.groupBy("source", "group").agg(F.sort_array(F.collect_list(item)).alias("rows"))
    plain = F.transform("rows", lambda r: F.struct(r["id"].alias("id"), r["size"].alias("size"),
                                                   r["key"].alias("key"), r["part"].alias("part")))
    kind = "struct<id:bigint,size:double,key:bigint,part:double>"
    start = F.struct(plain[0].cast(kind).alias("carry"), F.array().cast(f"array<{kind}>").alias("done"))
    ended = F.aggregate(F.slice(plain, 2, F.size(plain)), start,
                        lambda s, r: _duel(s, r).cast(f"struct<carry:{kind},done:array<{kind}>>"))
    return (grouped.withColumn("ended", ended)
            .select("source", "group", F.explode(F.concat(F.col("ended.done"), F.array("ended.carry"))).alias("row"))
            .select("source", "group", "row.*"))


def round_parts(rows: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Round each row's ``part`` in (0, 1) to 0 or 1 and keep the words that
    each source gives: (id, picked).

    ``rows`` has id, source, size above 0, key (a hash that decides draws) and
    part.  Groups of about ``group_rows`` rows leave at most one open row each;
    these meet again in groups, up a tree, until one is left in each source,
    which is rounded to the nearer side.  So a source misses its target by at
    most half a document.
    """
    spark = rows.sparkSession
    picked, level = None, 0
    while True:
        counts = rows.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / group_rows).alias("groups"))
        counts = counts.withColumnRenamed("source", "of")
        dealt = (rows.join(counts, F.col("source").eqNullSafe(F.col("of")))
                 .withColumn("group", F.pmod(F.xxhash64("key", F.lit(level)), F.col("groups"))).drop("of"))
        settled = stored(_round_groups(dealt), "mixing")
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        done = settled.filter(~is_open).select("id", (F.col("part") == 1).alias("picked"))
        picked = done if picked is None else picked.unionByName(done)
        rest = settled.filter(is_open).drop("group")
        level += 1
        if not rest.groupBy("source").count().filter("count > 1").head(1):
            return picked.unionByName(rest.select("id", (F.col("part") >= 0.5).alias("picked")))
        rows = rest


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: int = 2,
                key: str = "doc_id", source: str = "source", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Choose how often the mix repeats each document.

    Returns key, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``taken`` (words taken, repeats counted).
    All documents of a source have the same expected number of copies, target
    over source_size; its whole part is certain and the fraction is rounded by
    :func:`round_parts`.  Draws depend on key, source and size only, so reruns
    agree.  A null text has no words and nothing is taken from it; null is a
    source of its own; repeated rows are rounded one by one.  Columns in ``keep``
    come along.
    """
    kept = {name: f"keep{i}" for i, name in enumerate(keep or [])}
    sized = stored(docs.select(
        *[F.col(name).alias(held) for name, held in kept.items()],
        F.monotonically_increasing_id().alias("id"), F.col(key).alias("doc"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mixing")
    targets = source_targets(sized, weights, share, most).withColumnRenamed("source", "of")
    rated = stored(sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                   .withColumn("copies", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                               .otherwise(F.lit(0.0))), "mixing")
    part = F.col("copies") - F.floor("copies")
    open_rows = rated.filter((F.col("size") > 0) & (part > 1e-9) & (part < 1 - 1e-9)).select(
        "id", "source", F.col("size").cast("double").alias("size"),
        F.xxhash64("doc", "source", "size").alias("key"), part.alias("part"))
    picked = round_parts(open_rows).withColumnRenamed("id", "row")
    whole = F.when(F.col("picked").isNull(), F.round("copies")).otherwise(F.floor("copies") + F.col("picked").cast("int"))
    return (rated.join(picked, F.col("id") == F.col("row"), "left")
            .select(F.col("doc").alias(key), F.col("source"), "size", "source_size", "target",
                    (whole * F.col("size")).cast("long").alias("taken"),
                    *[F.col(held).alias(name) for name, held in kept.items()]))
