"""Declared destination tables: name, source name, row key and typed columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableSpec:
    """One replicated table.

    ``name`` is the destination table, ``source_name`` the table name as it
    appears on the change streams, ``keys`` the row key and ``columns`` the
    declared ``(name, Spark SQL type)`` pairs in order.
    """

    name: str
    source_name: str
    keys: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in self.columns)


def specs_from_registry(registry: DataFrame) -> dict[str, TableSpec]:
    """Read the table registry into specs keyed by destination name.

    The registry is a small catalog of declared schemas (one row per table),
    read once on the driver to build query plans; no data rows pass through.
    """
    specs = {}
    for row in registry.select("table_name", "source_name", "key_columns", "columns").collect():
        specs[row["table_name"]] = TableSpec(
            name=row["table_name"],
            source_name=row["source_name"],
            keys=tuple(row["key_columns"]),
            columns=tuple((c["name"], c["type"]) for c in row["columns"]),
        )
    return specs
