"""Differences between two records, one row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_differences(old: Column, new: Column, columns: Sequence[str], value_type: str,
                      compared: Column | None = None) -> Column:
    """The columns in which two records differ, NULL-safe, as an array of
    ``(column_name, old_value, new_value)`` with values of one type.

    ``compared`` is an array that says for each column, in order, whether it counts.
    """
    pairs = []
    for i, name in enumerate(columns):
        pair = F.struct(F.lit(name).alias("column_name"), old[name].cast(value_type).alias("old_value"),
                        new[name].cast(value_type).alias("new_value"))
        differ = ~old[name].eqNullSafe(new[name])
        pairs.append(F.when(differ if compared is None else differ & compared[i], pair))
    return F.array_compact(F.array(*pairs))
