"""Parse raw API responses using the declared schema of each endpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.functions.strict_json import parse_strictly, parse_typed
from meterwell.operators.snapshots import deduplicate_by_key
from meterwell.sources.schemas import RESPONSE_BODIES

_RAW_TEXT_COLUMNS = ("body", "line")


def parse_body(endpoint: str) -> Column:
    """Parse `body` as a JSON array, returning null if it is malformed.

    Statement cells are read as strings regardless of their type, but each row must be an array.
    """
    if endpoint != "statement":
        return parse_typed("body", RESPONSE_BODIES[endpoint])
    wrapped_rows = F.array(parse_strictly("body", RESPONSE_BODIES[endpoint]))
    return F.get(F.filter(wrapped_rows, lambda rows: F.forall(rows, F.isnotnull)), 0)


def parse_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's deduplicated responses with the parsed array in `entries`.

    A malformed response has null `entries` and retains its `body`, plus its `line` if it came from
    a file. These raw columns are set to null for valid responses.
    """
    raw_cols = [name for name in _RAW_TEXT_COLUMNS if name in responses.columns]
    parsed_df = (
        responses.filter(F.col("endpoint") == endpoint)
        .withColumn("entries", parse_body(endpoint))
        .withColumns(
            {name: F.expr(f"IF(entries IS NULL, {name}, NULL)") for name in raw_cols}
        )
    )
    return deduplicate_by_key(parsed_df, ["response_id"])


def filter_unreadable(parsed_df: DataFrame) -> DataFrame:
    """Return the responses that failed to parse and should be quarantined."""
    return parsed_df.filter("entries IS NULL").drop("entries")


def explode_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode `entries` into `entry` and a zero-based `entry_index`, keeping response metadata."""
    exploded_df = parsed_df.selectExpr(
        "*", "posexplode(entries) AS (entry_index, entry)"
    )
    return exploded_df.drop(*_RAW_TEXT_COLUMNS, "entries")


def explode_entry_fields(
    responses: DataFrame, endpoint: str, *fields: str
) -> DataFrame:
    """Like `explode_entries`, but replace `entry` with the given expressions over it.

    Deduplication runs after the projection, so unused entry fields are not shuffled.
    """
    entries = F.posexplode(parse_body(endpoint))
    projected_df = (
        responses.filter(F.col("endpoint") == endpoint)
        .select("*", entries.alias("entry_index", "entry"))
        .selectExpr("* EXCEPT (body, entry)", *fields)
    )
    return deduplicate_by_key(projected_df, ["response_id", "entry_index"])
