"""Load landed JSON response files into typed tables, and quarantine the malformed lines."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.strict_json import parse_strictly, parse_typed
from meterwell.session import cached, run_concurrently
from meterwell.sources import folders
from meterwell.sources.schemas import RESPONSE_BODIES
from meterwell.sources.store import Store

QUARANTINED_LINES = "quarantined_response_lines"

_POLL_SCHEMA = """struct<response_id: bigint, polled_at: timestamp_ntz, workspace_id: string,
    cluster_id: string, app_id: string, app_name: string>"""


def read_response_files(
    spark: SparkSession, landing_dir: str, endpoint: str
) -> DataFrame:
    """The lines `{"response_id": ..., "payload": ...}` below `<landing_dir>/endpoint=<endpoint>`.

    A line loads whole or not at all. Gives `response_id` and either the typed `payload` or the
    malformed `line`, whose id is still recovered if the line begins with it.
    """
    endpoint_dir = f"{landing_dir}/endpoint={endpoint}"
    paths = [endpoint_dir] if folders.exists(spark, endpoint_dir) else []
    schema = f"struct<response_id:bigint, payload:{RESPONSE_BODIES[endpoint]}>"
    parse = parse_strictly if endpoint == "statement" else parse_typed
    leading_id = F.regexp_extract(
        "value", r'\A\s*\{\s*"response_id"\s*:\s*(-?\d+)\s*[,}]', 1
    )
    return (
        spark.read.text(paths, recursiveFileLookup=True)
        .withColumn("parsed", parse("value", schema))
        .select(
            F.coalesce("parsed.response_id", leading_id.try_cast("bigint")).alias(
                "response_id"
            ),
            "parsed.payload",
            F.expr("IF(parsed.payload IS NULL, value, NULL) AS line"),
        )
    )


def read_polled_lines(spark: SparkSession, path: str, file_filter: Column) -> DataFrame:
    """Read JSON lines from the files matching `file_filter` into the `api_responses` columns.

    Each line is an object with those columns and the body as its last field, `payload`. The body is
    split off as text before parsing, so a malformed body does not affect the other columns. The raw
    `line` is also retained.
    """
    parts = F.split("value", r',\s*"payload"\s*:', 2)
    return (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .filter(file_filter)
        .select(
            parse_strictly(F.concat(parts[0], F.lit("}")), _POLL_SCHEMA).alias("poll"),
            F.regexp_extract(F.get(parts, 1), r"(?s)\A(.*)\}\s*\z", 1).alias("body"),
            F.col("value").alias("line"),
        )
        .select("poll.*", "body", "line")
    )


def ingest_response_files(
    spark: SparkSession, landing_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest each endpoint's files into `<endpoint>_responses` and quarantine malformed lines.

    Lines stored by an earlier run are skipped. Returns one row per stored line, with its
    `response_id`, `endpoint`, `outcome` and, if it was loaded, its number of `elements`.
    """
    store = Store(spark, store_dir)
    tasks = (
        partial(_ingest_endpoint, store, landing_dir, endpoint)
        for endpoint in RESPONSE_BODIES
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *tasks))


def _ingest_endpoint(store: Store, landing_dir: str, endpoint: str) -> DataFrame:
    with cached(read_response_files(store.spark, landing_dir, endpoint)) as lines:
        loaded_df = store.append_new(
            f"{endpoint}_responses",
            lines.filter("line IS NULL").drop("line"),
            ["response_id"],
        )
        quarantined_df = store.append_new(
            f"{QUARANTINED_LINES}/endpoint={endpoint}",
            lines.filter("line IS NOT NULL").drop("payload"),
            ["response_id", "line"],
        )
    common_exprs = ["response_id", f"'{endpoint}' AS endpoint"]
    return loaded_df.selectExpr(
        *common_exprs, "'loaded' AS outcome", "bigint(array_size(payload)) AS elements"
    ).union(quarantined_df.selectExpr(*common_exprs, "'quarantined'", "NULL"))
