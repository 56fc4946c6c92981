"""As-of join: each row meets the version of a key that stood at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import history as H


def join_as_of(rows: DataFrame, key: Column, at: Column, versions: DataFrame, version_key: Column, since: Column,
               tiebreak: Sequence[Column], values: dict[str, Column], split_rows: int = H.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Add ``values`` of the last version of ``key`` that began at or before ``at``.

    Every row stays and gets one version at most; without one the values are
    NULL.  Versions that begin together are ordered by ``tiebreak``.  A version that
    ends its key (a delete) should have NULL values.

    Rows and versions of a key are merged in time order and the last version is
    carried along, so a row never meets all versions of its key.  Keys with more
    than ``split_rows`` rows are cut into time slices; the last version of each
    slice is carried into the next.
    """
    order = [f"_tm_o{i}" for i in range(len(tiebreak))]
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    version = versions.select(version_key.alias("_tm_k"), since.alias("_tm_at"), F.lit(0).alias("_tm_side"),
                              *[c.alias(n) for c, n in zip(tiebreak, order, strict=True)],
                              F.struct(*[c.alias(n) for n, c in values.items()]).alias("_tm_version"))
    asked = rows.select(key.alias("_tm_k"), at.alias("_tm_at"), F.lit(1).alias("_tm_side"), own.alias("_tm_row"))
    both = H.checkpointed(version.filter("_tm_k IS NOT NULL").unionByName(asked, allowMissingColumns=True))
    keyed = both.filter("_tm_k IS NOT NULL")
    keyed, any_hot = H.bucketize(keyed, ["_tm_k"], F.col("_tm_at"), split_rows, with_flag=True)
    sequence = ["_tm_at", "_tm_side", *order]
    past = Window.partitionBy("_tm_k", "_tm_bucket").orderBy(*sequence).rowsBetween(Window.unboundedPreceding, 0)
    found = keyed.withColumn("_tm_found", F.last("_tm_version", ignorenulls=True).over(past))
    if any_hot:
        last = (keyed.filter("_tm_hot").groupBy("_tm_k", "_tm_bucket")
                .agg(F.max_by("_tm_version", F.when(F.col("_tm_version").isNotNull(), F.struct(*sequence))).alias("_tm_last")))
        earlier = Window.partitionBy("_tm_k").orderBy("_tm_bucket").rowsBetween(Window.unboundedPreceding, -1)
        carried = last.select("_tm_k", "_tm_bucket", F.last("_tm_last", ignorenulls=True).over(earlier).alias("_tm_carried"))
        found = found.join(carried, ["_tm_k", "_tm_bucket"], "left").withColumn("_tm_found", F.coalesce("_tm_found", "_tm_carried"))
    columns = [F.col("_tm_row")[c].alias(c) for c in rows.columns]
    met = found.filter("_tm_side = 1").select(*columns, *[F.col("_tm_found")[n].alias(n) for n in values])
    alone = both.filter("_tm_k IS NULL").select(*columns, *[F.col("_tm_version")[n].alias(n) for n in values])
    return met.unionByName(alone)
