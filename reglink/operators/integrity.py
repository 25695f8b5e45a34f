"""Declared references checked against the data, id high-water marks and renumbering.

Parquet enforces no foreign keys, so the declared ones are verified with anti joins. Each
constraint yields one aggregate row; the rows are combined with ``unionByName`` into a
single plan, so one action runs every check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglink.operators.numbering import dense_number


@dataclass(frozen=True)
class ForeignKey:
    name: str
    table: str
    column: str
    foreign_table: str
    foreign_column: str


# References between the register, link, subscription and circuit tables.
DECLARED_FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("entrance_building", "entrance", "egid", "building", "egid"),
    ForeignKey("entrance_street", "entrance", "esid", "street", "esid"),
    ForeignKey("link_entrance", "link", "egaid", "entrance", "egaid"),
    ForeignKey("link_subscription", "link", "subscription_id", "subscription", "id"),
    ForeignKey("circuit_provider", "circuit", "provider_id", "provider", "id"),
    ForeignKey("circuit_circuit_type", "circuit", "type_id", "circuit_type", "id"),
    ForeignKey("circuit_termination", "circuit", "termination_a_id", "termination", "id"),
)

# The column identifying a row of each child table in an orphan listing.
ROW_IDS: dict[str, str] = {"entrance": "egaid", "link": "subscription_id", "circuit": "id"}

# Id columns whose largest value new ids continue from.
ID_COLUMNS: tuple[tuple[str, str], ...] = (
    ("street", "esid"),
    ("building", "egid"),
    ("entrance", "egaid"),
    ("subscription", "id"),
    ("circuit", "id"),
    ("termination", "id"),
    ("provider", "id"),
    ("circuit_type", "id"),
    ("app_user", "id"),
)


def _select_constraints(
    constraints: Sequence[ForeignKey], table: str | None, schema: Mapping[str, Sequence[str]] | None, schema_name: str | None
) -> list[ForeignKey]:
    chosen = list(constraints)
    if table is not None:
        chosen = [c for c in chosen if c.table == table]
    if schema_name is not None:
        members = set((schema or {}).get(schema_name, ()))
        chosen = [c for c in chosen if c.table in members]
    return chosen


def orphans(tables: Mapping[str, DataFrame], fk: ForeignKey) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent value."""
    child = tables[fk.table]
    parent = tables[fk.foreign_table].select(F.col(fk.foreign_column).alias("_parent_key"))
    present = child.where(F.col(fk.column).isNotNull())
    return present.join(parent, present[fk.column] == parent["_parent_key"], "left_anti")


def foreign_key_audit(
    tables: Mapping[str, DataFrame],
    constraints: Sequence[ForeignKey] = DECLARED_FOREIGN_KEYS,
    table: str | None = None,
    schema: str | None = None,
    schemas: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """One row per declared constraint with its number of orphan child rows.

    ``table`` and ``schema`` narrow the listing to one child table or to the tables of a
    named schema (``schemas`` maps schema names to table names).
    """
    parts = []
    for fk in _select_constraints(constraints, table, schemas, schema):
        counted = orphans(tables, fk).agg(F.count("*").alias("orphan_rows"))
        parts.append(
            counted.select(
                F.lit(fk.name).alias("constraint_name"),
                F.lit(fk.table).alias("table_name"),
                F.lit(fk.column).alias("column_name"),
                F.lit(fk.foreign_table).alias("foreign_table_name"),
                F.lit(fk.foreign_column).alias("foreign_column_name"),
                "orphan_rows",
            )
        )
    return _union(parts)


def orphan_listing(
    tables: Mapping[str, DataFrame],
    constraints: Sequence[ForeignKey] = DECLARED_FOREIGN_KEYS,
    row_ids: Mapping[str, str] = ROW_IDS,
) -> DataFrame:
    """Each child row and broken constraint: ``constraint_name, row_id, orphan_value``."""
    parts = [
        orphans(tables, fk).select(
            F.lit(fk.name).alias("constraint_name"),
            F.col(row_ids[fk.table]).cast("bigint").alias("row_id"),
            F.col(fk.column).cast("bigint").alias("orphan_value"),
        )
        for fk in constraints
    ]
    return _union(parts)


def id_high_water_marks(
    tables: Mapping[str, DataFrame], id_columns: Sequence[tuple[str, str]] = ID_COLUMNS
) -> DataFrame:
    """Largest value per id column, NULL for an empty table."""
    parts = [
        tables[t].agg(F.max(c).cast("bigint").alias("last_value")).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "last_value"
        )
        for t, c in id_columns
    ]
    return _union(parts)


def renumber_ids(
    df: DataFrame, id_col: str, order_by: Sequence[str | Column], start: int = 1, old_col: str = "old_id"
) -> DataFrame:
    """Number rows densely from ``start`` in ``order_by`` order, keeping the old id."""
    kept = df.withColumnRenamed(id_col, old_col)
    order = [old_col if c == id_col else c for c in order_by]
    numbered = dense_number(kept, order, id_col=id_col, start=start)
    return numbered.select(id_col, old_col, *[c for c in df.columns if c != id_col])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
