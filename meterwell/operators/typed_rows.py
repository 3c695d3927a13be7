"""Parse rows of string cells into named, typed columns using a positional schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.functions.strict_json import is_json_object, scalar_members
from meterwell.functions.times import rfc3339_ms
from meterwell.operators.enrichment import with_cluster, with_warehouse
from meterwell.settings import require, require_known


def _parse_integer(cell: Column) -> Column:
    return F.when(cell.rlike(r"\A[+-]?\d+\z"), cell.try_cast("bigint"))


def _parse_number(cell: Column) -> Column:
    value = cell.try_cast("double")
    well_formed = cell.rlike(r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z")
    return F.when(well_formed & (F.abs(value) < float("inf")), value)


def _id(cell: Column) -> Column:
    return F.nullif(cell, F.lit(""))


@dataclass(frozen=True)
class _CellType:
    read: Callable[[Column], Column] = lambda cell: cell
    fault: str | None = None
    is_valid: Callable[[Column], Column] | None = None

    def rejects(self, cell: Column) -> Column:
        valid = self.is_valid(cell) if self.is_valid else self.read(cell).isNotNull()
        return (cell != "") & ~valid


CELL_TYPES = {
    "text": _CellType(),
    "integer": _CellType(_parse_integer, "bad_integer"),
    "number": _CellType(_parse_number, "bad_number"),
    "time": _CellType(rfc3339_ms, "bad_time"),
    "tags": _CellType(scalar_members, "bad_tags", is_json_object),
    "identity": _CellType(),
    "cluster": _CellType(_id),
    "warehouse": _CellType(_id),
    "ignored": _CellType(),
}
_LOOKUPS = {"cluster": with_cluster, "warehouse": with_warehouse}


@dataclass(frozen=True)
class CellSpec:
    """The name and type of the cell at one position. A null cell is treated as empty.

    `text` is kept unchanged. `integer`, `number`, `time` (RFC 3339, to epoch milliseconds) and
    `tags` (a JSON object, to its scalar members) are null when empty and invalid when malformed.
    `identity` is text that is only kept on request. `cluster` and `warehouse` are lookup keys,
    and must be named `cluster_id` and `warehouse_id`. `ignored` is dropped.
    """

    name: str
    type: str = "text"

    def __post_init__(self) -> None:
        require_known("cell types", [self.type], CELL_TYPES)
        require(
            self.type not in _LOOKUPS or self.name == f"{self.type}_id",
            f"a {self.type} cell must be named {self.type}_id",
        )


def cell_text(position: int) -> Column:
    return F.expr(f"coalesce(get(cells, {position}), '')")


def has_all_cells(schema: Sequence[CellSpec]) -> Column:
    return F.expr(f"array_size(cells) <=> {len(schema)}")


def first_validation_error(schema: Sequence[CellSpec]) -> Column:
    """Return the first error in `cells` as a struct of `reason` and `cell`, or null if valid."""

    def build_error(reason: str, cell: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), cell.alias("cell"))

    error = F.when(
        ~has_all_cells(schema), build_error("column_count", F.lit(None).cast("string"))
    )
    for position, spec in enumerate(schema):
        cell_type = CELL_TYPES[spec.type]
        text = cell_text(position)
        if cell_type.fault:
            error = error.when(
                cell_type.rejects(text), build_error(cell_type.fault, text)
            )
    return error


def parse_typed_rows(
    df: DataFrame,
    schema: Sequence[CellSpec],
    resources_df: DataFrame,
    *,
    keep_invalid: bool = False,
    identity: bool = False,
) -> DataFrame:
    """Replace the `cells` array with typed columns, and look up cluster and warehouse ids.

    Rows with an invalid cell are dropped or, with `keep_invalid`, kept with a null in its place.
    Rows with the wrong cell count are always dropped, as they cannot be mapped to the schema.
    """
    excluded_types = {"ignored"} if identity else {"ignored", "identity"}
    output_specs = {
        position: spec
        for position, spec in enumerate(schema)
        if spec.type not in excluded_types
    }
    names = [*df.columns, *(spec.name for spec in output_specs.values())]
    require(
        len(set(names)) == len(names),
        "cell names must differ from all other column names",
    )

    row_filter = (
        has_all_cells(schema)
        if keep_invalid
        else first_validation_error(schema).isNull()
    )
    typed_df = df.filter(row_filter).withColumns(
        {
            spec.name: CELL_TYPES[spec.type].read(cell_text(position))
            for position, spec in output_specs.items()
        }
    )
    for spec in schema:
        if spec.type in _LOOKUPS:
            typed_df = _LOOKUPS[spec.type](typed_df, resources_df, identity)
    return typed_df.drop("cells")
