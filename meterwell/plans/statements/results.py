"""Parse statement results into typed rows, quarantine invalid rows, and explode tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.strict_json import scalar_members
from meterwell.operators.enrichment import with_workspace
from meterwell.operators.typed_rows import (
    CellSpec,
    cell_text,
    first_validation_error,
    has_all_cells,
    parse_typed_rows,
)
from meterwell.sources.responses import explode_entry_fields, parse_responses
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table, read_tables

STATEMENT_EVENTS = "statement_events"
REJECTED_ROWS = "rejected_statement_rows"

# Result schema of the ad hoc usage statement, in column order.
USAGE_STATEMENT = (
    CellSpec("record_id"),
    CellSpec("sku_name"),
    CellSpec("usage_start_ms", "time"),
    CellSpec("usage_quantity", "number"),
    CellSpec("job_id", "integer"),
    CellSpec("tags", "tags"),
    CellSpec("run_as", "identity"),
    CellSpec("cluster_id", "cluster"),
    CellSpec("note", "ignored"),
)

_ROW_KEY = ["response_id", "row_index"]


def explode_statement_rows(responses: DataFrame) -> DataFrame:
    """Return each row of each parseable statement response once, as `row_index` and `cells`."""
    entries = explode_entry_fields(responses, "statement", "entry AS cells")
    return entries.selectExpr(
        "response_id", "entry_index AS row_index", "polled_at", "workspace_id", "cells"
    )


def statement_rows_typed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    description: Sequence[CellSpec] = USAGE_STATEMENT,
    keep_invalid: bool = False,
    identity: bool = False,
    query_id: str = "usage_statement",
    query_title: str = "Ad hoc usage statement",
) -> DataFrame:
    """Append typed statement result rows to the `query_id` partition of the event table.

    Returns the table's scalar columns and the names of the referenced clusters and warehouses.
    The title, tags and other resource metadata are stored but not returned.
    """
    responses, resources = read_tables(
        spark, data_dir, "api_responses", "resource_list"
    )
    typed_rows = parse_typed_rows(
        with_workspace(explode_statement_rows(responses), resources),
        description,
        resources,
        keep_invalid=keep_invalid,
        identity=identity,
    )
    events = typed_rows.withColumns(
        {"query_title": F.lit(query_title), "event_date": F.to_date("polled_at")}
    )
    table = f"{STATEMENT_EVENTS}/query_id={query_id}"
    stored_events = Store(spark, store_dir).append_new(
        table, events, _ROW_KEY, day="event_date"
    )
    output_cols = [cell.name for cell in description if cell.type != "tags"]
    output_cols += ["cluster_name", "warehouse_name"]
    return stored_events.select(
        *_ROW_KEY,
        "workspace_id",
        *(f"`{name}`" for name in output_cols if name in typed_rows.columns),
    )


def statement_row_rejects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    description: Sequence[CellSpec] = USAGE_STATEMENT,
) -> DataFrame:
    """Quarantine invalid rows and malformed responses, along with their raw text.

    Returns each with its first validation error. Malformed responses have the reason `bad_body`.
    """
    parsed_responses = parse_responses(
        read_table(spark, data_dir, "api_responses"), "statement"
    )
    rejects = (
        parsed_responses.selectExpr(
            "*", "posexplode_outer(entries) AS (row_index, cells)"
        )
        .filter("entries IS NULL OR row_index IS NOT NULL")
        .withColumn("fault", first_validation_error(description))
        .filter("fault IS NOT NULL")
        .selectExpr(
            *_ROW_KEY,
            "nvl2(row_index, fault.reason, 'bad_body') AS reason",
            "fault.cell",
            "nvl2(row_index, to_json(cells), body) AS raw_text",
            "workspace_id",
            "polled_at",
        )
    )
    stored_rejects = Store(spark, store_dir).append_new(
        REJECTED_ROWS, rejects, _ROW_KEY
    )
    return stored_rejects.select(*_ROW_KEY, "reason", "cell")


def statement_tag_attributes(
    spark: SparkSession,
    data_dir: str,
    description: Sequence[CellSpec] = USAGE_STATEMENT,
    cell_name: str = "tags",
) -> DataFrame:
    """Explode a tag cell into one typed row per scalar member, even if other cells are invalid."""
    cell_index = [cell.name for cell in description].index(cell_name)
    return (
        explode_statement_rows(read_table(spark, data_dir, "api_responses"))
        .filter(has_all_cells(description))
        .select(*_ROW_KEY, F.inline(scalar_members(cell_text(cell_index))))
        .selectExpr(
            *_ROW_KEY,
            "key AS tag_key",
            "value_type",
            "IF(value_type = 'string', value, NULL) AS string_value",
            "IF(value_type = 'number', double(value), NULL) AS number_value",
            "IF(value_type = 'boolean', boolean(value), NULL) AS boolean_value",
        )
    )
