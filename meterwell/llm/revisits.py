"""Restore the pages that a web archive holds only as "304 Not Modified" revisit records.

A revisit record has headers but no payload. Its payload comes from the latest earlier full response
for the same canonical URL, provided that their validators match. The revisit's headers then update
the stored ones, as they would in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.llm.scratch import ScratchDirectory
from meterwell.llm.urls import canonical_url
from meterwell.operators.joins import lookup_large
from meterwell.operators.ordered import with_global_position, nearest, running

# Headers that a 304 must not update: they describe the stored payload or are hop-by-hop.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_BLANK_LINE = "\r\n\r\n"


def _parse_header_fields(header_text: Column) -> Column:
    """Parse headers into `name`/`value` structs, skipping the start line and unfolding lines."""
    lines = F.split(
        F.regexp_replace(F.make_valid_utf8(header_text), r"\r\n[ \t]+", " "), "\r\n"
    )
    parts = F.transform(lines, lambda line: F.split(line, ":", 2))
    return F.transform(
        F.filter(parts, lambda part, index: (index > 0) & (F.size(part) == 2)),
        lambda part: F.struct(
            F.trim(part[0]).alias("name"), F.btrim(part[1], F.lit(" \t")).alias("value")
        ),
    )


def _get_header(fields: Column | str, name: str) -> Column:
    return F.get(F.filter(fields, lambda field: F.lower(field["name"]) == name), 0)[
        "value"
    ]


def parse_records(raw_df: DataFrame, column: str = "record") -> DataFrame:
    """Parse uncompressed WARC records, one per row, into the input schema of `resolve_revisits`.

    Missing or malformed fields are null. The payload bytes are left unchanged.
    """

    def extract_header_text(col_name: str) -> Column:
        return F.substring_index(F.col(col_name).cast("string"), _BLANK_LINE, 1)

    def extract_body(col_name: str, length: Column) -> Column:
        return F.substring(
            col_name,
            F.octet_length(extract_header_text(col_name)) + len(_BLANK_LINE) + 1,
            length,
        )

    def evaluate_once(value: Column) -> Column:
        """Wrap `value` in a generator so Spark does not inline it into every downstream filter."""
        return F.explode_outer(F.array(value))

    block_length = _get_header("warc", "content-length").try_cast("int")
    return (
        raw_df.select(F.col(column).alias("record"))
        .withColumn(
            "warc", evaluate_once(_parse_header_fields(extract_header_text("record")))
        )
        .withColumn("block", evaluate_once(extract_body("record", block_length)))
        .select(
            _get_header("warc", "warc-record-id").alias("record_id"),
            _get_header("warc", "warc-type").alias("warc_type"),
            _get_header("warc", "warc-target-uri").alias("target_uri"),
            F.try_to_timestamp(_get_header("warc", "warc-date")).alias("warc_date"),
            _get_header("warc", "warc-profile").alias("profile"),
            (
                _get_header("warc", "warc-truncated").isNotNull()
                | (F.length("block") < block_length)
            ).alias("truncated"),
            F.regexp_extract(extract_header_text("block"), r"^HTTP/\S+ +(\d+)", 1)
            .try_cast("int")
            .alias("status"),
            _parse_header_fields(extract_header_text("block")).alias("headers"),
            extract_body("block", F.length("block")).alias("payload"),
        )
    )


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to its latest earlier response, adding that key as `original`.

    Captures are sorted into evenly sized blocks, so a hot URL can span any number of tasks. On
    timestamp ties revisits sort first, so only strictly earlier responses match.
    """
    ordered = with_global_position(captures, ["url", "warc_date", "is_response", "key"])
    is_valid_response = F.expr("is_response AND url != '' AND warc_date IS NOT NULL")
    aggregations = {"original": nearest(F.when(is_valid_response, F.col("key")))}
    matched = running(
        ordered, aggregations, keys=["url"], order=["position"], block=F.col("block")
    )
    return matched.filter("NOT is_response").select(*captures.columns, "original")


def _classify_outcome() -> Column:
    new_etag, old_etag = (
        _get_header(side, "etag") for side in ("headers", "stored.headers")
    )
    new_modified, old_modified = (
        _get_header(side, "last-modified") for side in ("headers", "stored.headers")
    )
    etags_match = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    has_no_validators = F.coalesce(
        new_etag, old_etag, new_modified, old_modified
    ).isNull()
    validators_match = F.coalesce(
        etags_match, new_modified == old_modified, F.when(has_no_validators, True)
    )
    return (
        F.when(F.expr("url = '' OR warc_date IS NULL"), "malformed")
        .when(F.isnull("stored"), "no_earlier_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("no_common_validator")
    )


def _merge_headers() -> Column:
    """Upsert the revisit's headers into the stored ones, skipping those it must not update."""
    connection = F.lower(F.coalesce(_get_header("headers", "connection"), F.lit("")))
    protected_names = F.concat(
        F.lit(list(PROTECTED_HEADERS)), F.split(connection, r"\s*,\s*")
    )

    def drop_headers(col_name: str, names: Column) -> Column:
        fields = F.coalesce(col_name, F.array())
        return F.filter(
            fields, lambda field: ~F.array_contains(names, F.lower(field["name"]))
        )

    updates = drop_headers("headers", protected_names)
    updated_names = F.transform(updates, lambda field: F.lower(field["name"]))
    return F.concat(drop_headers("stored.headers", updated_names), updates)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, with its `outcome` and, if resolved, its content.

    `records` has `record_id`, `warc_type`, `target_uri`, `warc_date`, `profile`, `truncated`,
    `status`, `headers` (an array of `name` and `value`) and `payload`. A full response has status
    200 and is not truncated. The outcomes are:

    * `resolved`: The ETags match; a weak revisit ETag also matches its strong form. If either ETag
      is missing, the Last-Modified values match, or neither record has any validator.
    * `validator_mismatch`, `no_common_validator`: The latest response could not be validated.
      There is no fallback to older ones. `refers_to` and `refers_to_date` still identify it.
    * `no_earlier_response`: No full response has a strictly earlier timestamp.
    * `malformed`: The revisit lacks a valid URL or date. Responses without them are ignored.

    Timestamp ties between responses go to the highest record id. Duplicate revisits produce
    duplicate rows, while responses are deduplicated. Null headers are treated as empty. Payloads
    are never truncated, extra columns are ignored, and empty input returns no rows.
    """
    is_response = F.expr(
        "lower(warc_type) <=> 'response' AND status <=> 200 AND truncated IS NOT TRUE"
    )
    is_revisit = F.expr(
        "lower(warc_type) = 'revisit' AND profile LIKE '%/server-not-modified'"
    )
    content_hash = F.xxhash64("target_uri", "warc_date", "headers", "payload")
    key = F.concat_ws("\0", F.coalesce("record_id", F.lit("")), F.hex(content_hash))
    revisit_columns = ("record_id", "target_uri", "headers")

    with ScratchDirectory(records.sparkSession) as scratch:
        captures = records.filter(is_response | is_revisit).select(
            F.coalesce(canonical_url("target_uri"), F.lit("")).alias("url"),
            "warc_date",
            is_response.alias("is_response"),
            key.alias("key"),
            *(F.when(is_revisit, F.col(name)).alias(name) for name in revisit_columns),
        )
        revisits = scratch.result(_with_latest_response(scratch.table(captures)))

    stored = F.struct("record_id", "warc_date", "headers", "payload").alias("stored")
    originals = (
        records.filter(is_response)
        .select(key.alias("original"), stored)
        .dropDuplicates(["original"])
        .join(revisits.select("original").distinct().hint("shuffle_hash"), "original")
    )
    is_resolved = F.col("outcome") == "resolved"
    return (
        lookup_large(revisits, originals, ["original"])
        .withColumn("outcome", _classify_outcome())
        .select(
            "record_id",
            "target_uri",
            F.nullif("url", F.lit("")).alias("canonical_url"),
            "warc_date",
            "outcome",
            F.col("stored.record_id").alias("refers_to"),
            F.col("stored.warc_date").alias("refers_to_date"),
            F.when(is_resolved, _merge_headers()).alias("headers"),
            F.when(is_resolved, F.col("stored.payload")).alias("payload"),
        )
    )
