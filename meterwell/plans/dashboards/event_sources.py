"""Event sources for reports, read from a store or derived on demand from the raw tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions import links
from meterwell.functions.log_formats import is_from_driver_host, extract_path_ids
from meterwell.functions.times import DAY_MS, epoch_ms
from meterwell.operators import enrichment
from meterwell.operators.lifecycle import find_open_entities
from meterwell.plans.billing import job_costs, pricing, rollups
from meterwell.plans.billing.job_definitions import with_job_name
from meterwell.plans.billing.usage import usage_events
from meterwell.plans.dataflows import feeds as dataflows
from meterwell.plans.events import with_collection_metadata
from meterwell.plans.job_runs import feeds as job_runs
from meterwell.plans.logs import records as logs
from meterwell.plans.logs import reports as log_reports
from meterwell.plans.logs.table import CLUSTER_LOGS
from meterwell.plans.spark_apps import feeds as spark_apps
from meterwell.plans.spark_apps import resource_reports, samples, work
from meterwell.plans.sql_queries import feed as sql_queries
from meterwell.settings import BillingScope, Collection, Days, require_known
from meterwell.sources.keyed_table import KeyedTable
from meterwell.sources.responses import parse_responses
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table, read_tables

# Display columns, each added to any source that has its required input columns.
_DISPLAY_COLUMNS = {
    "workspace": (links.short_workspace_name, {"workspace_name"}),
    "run_link": (links.run_link, {"workspace_url", "job_id", "run_id"}),
    "task_link": (links.task_link, {"workspace_url", "job_id", "task_run_id"}),
    "short_update": (links.short_update_id, {"update_id"}),
    "update_link": (links.update_link, {"workspace_url", "pipeline_id", "update_id"}),
    "query_link": (links.query_link, {"workspace_url", "warehouse_id", "query_id"}),
}

# Columns that identify users, mapped to their data types.
_IDENTITY_COLUMNS = {
    **dict.fromkeys(["user_id", "executed_as_user_id"], "bigint"),
    **dict.fromkeys(["user_name", "executed_as_user_name", "run_as"], "string"),
    **dict.fromkeys(
        ["cluster_creator", "cluster_single_user_name", "warehouse_creator"], "string"
    ),
}

# Event time columns in priority order: the first one present in a stored table is used.
_TIME_COLUMNS = (
    "event_ms",
    "usage_start_ms",
    "query_end_time_ms",
    "minute_ms",
    "bucket_start",
    "log_time",
    "usage_date",
    "creation_ms",
    "queue_ms",
    "change_time",
    "price_start_ms",
    "started_ms",
    "polled_at",
)

# Sources stored in the job cost table, each with the date column it is partitioned by.
_COST_REPORTS = {
    "daily_run_costs": (job_costs.PER_RUN, "usage_date"),
    "daily_job_costs": (job_costs.PER_JOB, "usage_date"),
    "daily_failures": (job_costs.FAILURES, "usage_date"),
    "repairs": (job_costs.REPAIRS, "last_day"),
}
_SOURCE_TABLES = {
    **{name: report.table for name, (report, _) in _COST_REPORTS.items()},
    **dict.fromkeys(["log_records", "listener_events"], CLUSTER_LOGS),
}


def _date_to_epoch_ms(day: str) -> Column:
    return F.unix_date(day).cast("bigint") * DAY_MS


def _enrich_events(df: DataFrame, resources: DataFrame, event_ms: Column) -> DataFrame:
    return enrichment.with_workspace_and_cluster(
        df.withColumn("event_ms", event_ms), resources
    )


def _enrich_log_records(records: DataFrame, resources: DataFrame) -> DataFrame:
    """Enrich log records, using `collected_at` as the event time when `log_time` is null."""
    records = records.withColumn("is_driver", is_from_driver_host()).withColumns(
        extract_path_ids()
    )
    return _enrich_events(
        records, resources, epoch_ms(F.coalesce("log_time", "collected_at"))
    )


def _enrich_listener_events(lines: DataFrame, resources: DataFrame) -> DataFrame:
    return _enrich_events(
        log_reports.listener_events(lines), resources, epoch_ms("collected_at")
    )


def _select_events_for_days(df: DataFrame, days: Days) -> DataFrame:
    """Prune a stored table's partitions to `days` and add `event_ms` (null without a time column)."""
    dtypes = dict(df.dtypes)
    ms_converters = {
        "bigint": F.col,
        "date": _date_to_epoch_ms,
        "timestamp_ntz": epoch_ms,
    }
    time_candidates = (
        ms_converters[dtypes[name]](name) for name in _TIME_COLUMNS if name in dtypes
    )
    # Statement events are partitioned by poll date rather than by event time.
    date_column = "event_date" if "event_ms" in dtypes else "usage_date"
    df = df.filter(days.include(date_column)) if date_column in dtypes else df
    return df.withColumn("event_ms", next(time_candidates, F.lit(None).cast("bigint")))


class DerivedEvents:
    """Derives events from the raw tables, with one method per source covering at least `days`."""

    def __init__(self, spark: SparkSession, data_dir: str, days: Days) -> None:
        self._spark, self._data_dir = spark, data_dir
        self._collection = Collection.covering(days, identity=True)
        self._scope = BillingScope(days)
        self._resources = self._table("resource_list")

    def priced_usage(self) -> DataFrame:
        usage = pricing.read_priced_usage(self._spark, self._data_dir)
        return usage.filter(self._scope.days.include("usage_date")).withColumns(
            {
                "event_ms": epoch_ms("usage_start_time"),
                "usage_quantity": pricing.counted_quantity(),
            }
        )

    def described_usage(self) -> DataFrame:
        return usage_events(
            self.priced_usage(), self._table("job_versions"), self._resources, True
        )

    def daily_usage_by_compute(self) -> DataFrame:
        totals = rollups.daily_usage_by_compute(self.priced_usage(), self._resources)
        return totals.withColumn("event_ms", _date_to_epoch_ms("usage_date"))

    def daily_job_spend(self) -> DataFrame:
        job_versions = self._table("job_versions")
        totals = rollups.daily_job_spend(
            self.priced_usage(), job_versions, self._resources, True
        )
        return totals.withColumn("event_ms", _date_to_epoch_ms("usage_date"))

    def daily_run_costs(self) -> DataFrame:
        return self._of_jobs(job_costs.daily_run_costs(self._job_costs()))

    def daily_job_costs(self) -> DataFrame:
        return self._of_jobs(job_costs.daily_job_costs(self._job_costs()))

    def daily_failures(self) -> DataFrame:
        return self._of_jobs(self._charged(job_costs.read_daily_failures))

    def repairs(self) -> DataFrame:
        return self._of_jobs(self._charged(job_costs.read_repair_costs), day="last_day")

    def job_run_events(self) -> DataFrame:
        return self._feed(job_runs.job_run_events, "job_runs")

    def task_run_events(self) -> DataFrame:
        return self._feed(job_runs.task_run_events, "job_runs")

    def job_run_summaries(self) -> DataFrame:
        return self._summary(job_runs.run_state_counts, "job_runs")

    def update_events(self) -> DataFrame:
        return self._feed(dataflows.update_lifecycle, "flow_events")

    def flow_run_events(self) -> DataFrame:
        return self._feed(dataflows.flow_lifecycle, "flow_events")

    def expectation_events(self) -> DataFrame:
        return self._feed(dataflows.expectation_events, "flow_events")

    def dataflow_summaries(self) -> DataFrame:
        return self._summary(dataflows.dataflow_state_counts, "flow_events")

    def query_events(self) -> DataFrame:
        return self._feed(sql_queries.query_events, "query_history")

    def spark_job_events(self) -> DataFrame:
        return spark_apps.spark_job_events(
            self._spark_jobs(), self._resources, self._collection
        )

    def spark_stage_events(self) -> DataFrame:
        return self._stage_feed(spark_apps.stage_events)

    def spark_task_events(self) -> DataFrame:
        return self._stage_feed(spark_apps.task_events)

    def executor_samples(self) -> DataFrame:
        return samples.executor_samples(self._responses("executors"), self._resources)

    def rdd_samples(self) -> DataFrame:
        return samples.rdd_samples(self._responses("rdds"), self._resources)["rdd"]

    def rdd_distribution_samples(self) -> DataFrame:
        return samples.rdd_samples(self._responses("rdds"), self._resources)[
            "distribution"
        ]

    def rdd_partition_samples(self) -> DataFrame:
        return samples.rdd_samples(self._responses("rdds"), self._resources)[
            "partition"
        ]

    def host_samples(self) -> DataFrame:
        hosts = resource_reports.host_samples(self._table("api_responses"))
        return _enrich_events(hosts, self._resources, F.col("sample_ms"))

    def log_records(self) -> DataFrame:
        return _enrich_log_records(
            logs.log_records(self._table("log_lines")), self._resources
        )

    def listener_events(self) -> DataFrame:
        return _enrich_listener_events(self._table("log_lines"), self._resources)

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def _job_costs(self) -> DataFrame:
        return pricing.read_job_costs(self._spark, self._data_dir, self._scope.days)

    def _charged(self, read_costs: Callable[..., DataFrame]) -> DataFrame:
        return read_costs(
            self._spark, self._data_dir, self._scope, self._collection.identity
        )

    def _of_jobs(self, costs: DataFrame, day: str = "usage_date") -> DataFrame:
        enriched = with_job_name(costs, self._table("job_versions"))
        enriched = enrichment.with_workspace(enriched, self._resources)
        return enriched.withColumn("event_ms", _date_to_epoch_ms(day))

    def _feed(self, transform: Callable[..., DataFrame], table_name: str) -> DataFrame:
        return transform(self._table(table_name), self._resources, self._collection)

    def _summary(
        self, transform: Callable[..., DataFrame], table_name: str
    ) -> DataFrame:
        """Return state counts by replaying a collection at the end of the date range."""
        final_collection = replace(
            self._collection, cursor=self._collection.now, replay=True
        )
        counts = transform(self._table(table_name), self._resources, final_collection)
        return counts.withColumn("event_ms", F.lit(final_collection.now_ms - 1))

    def _spark_jobs(self) -> DataFrame:
        return work.read_jobs(self._spark, self._data_dir)

    def _stage_feed(self, transform: Callable[..., DataFrame]) -> DataFrame:
        stages = work.get_latest_stages(
            self._table("spark_stages"), tasks=F.map_values("tasks")
        )
        return transform(stages, self._spark_jobs(), self._resources, self._collection)

    def _responses(self, endpoint: str) -> DataFrame:
        return parse_responses(self._table("api_responses"), endpoint)


DERIVED_SOURCES = [name for name in vars(DerivedEvents) if not name.startswith("_")]

# Sources of start events with no matching completion, mapped to their base source and entity key.
OPEN_SOURCES = {
    "open_job_runs": ("job_run_events", ["workspace_id", "run_id"]),
    "open_updates": ("update_events", ["update_id"]),
    "open_spark_jobs": ("spark_job_events", [*work.SPARK_JOB_KEY, "submission_ms"]),
}


class EventSources:
    """Reads event sources by name, each with its event time in `event_ms`.

    Every table in `store_dir` is a source. Sources missing from the store are derived from the
    raw tables. Unless `identity` is set, columns that identify users are masked with nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        identity: bool = False,
    ) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._identity = identity
        self._store = Store(spark, store_dir) if store_dir else None

    def is_stored(self, name: str) -> bool:
        return self._store is not None and self._store.exists(
            _SOURCE_TABLES.get(name, name)
        )

    def read(self, name: str, days: Days = Days()) -> DataFrame:
        """Read a source's events, pruning partitions outside `days` where possible."""
        if name in OPEN_SOURCES:
            source, keys = OPEN_SOURCES[name]
            return find_open_entities(self.read(source, Days(first=days.first)), keys)
        events = (
            self._stored(name, days)
            if self.is_stored(name)
            else self._derived(name, days)
        )
        columns = set(events.columns)
        display_columns = {
            name: build()
            for name, (build, inputs) in _DISPLAY_COLUMNS.items()
            if inputs <= columns
        }
        if self._identity:
            return events.withColumns(display_columns)
        identity_columns = columns & _IDENTITY_COLUMNS.keys()
        masked_columns = {
            name: F.lit(None).cast(_IDENTITY_COLUMNS[name]) for name in identity_columns
        }
        return events.withColumns(display_columns | masked_columns).drop(
            "identity_metadata"
        )

    def _derived(self, name: str, days: Days) -> DataFrame:
        require_known("event source", [name], [*DERIVED_SOURCES, *OPEN_SOURCES])
        return getattr(DerivedEvents(self.spark, self._data_dir, days), name)()

    def _stored(self, name: str, days: Days) -> DataFrame:
        if name in _COST_REPORTS:
            report, date_column = _COST_REPORTS[name]
            costs = report.read(self._store).filter(days.include(date_column))
            return costs.withColumn("event_ms", _date_to_epoch_ms(date_column))
        if name in _SOURCE_TABLES:
            return self._stored_logs(name)
        if name not in DERIVED_SOURCES:
            return _select_events_for_days(self._table(name), days)
        # Read with the derived schema, since the stored table may be empty or lack identity columns.
        template = self._derived(name, days)
        is_rollup = "usage_date" in template.columns
        template = (
            template.drop("event_ms")
            if is_rollup
            else with_collection_metadata(template, Collection())
        )
        return _select_events_for_days(self._store.read(name, template.schema), days)

    def _stored_logs(self, name: str) -> DataFrame:
        lines, resources = read_tables(
            self.spark, self._data_dir, "log_lines", "resource_list"
        )
        records = self._store.read(CLUSTER_LOGS, logs.log_records(lines).schema)
        if name == "log_records":
            return _enrich_log_records(records, resources)
        lines = records.filter("log_type = 'spark-eventlog'").selectExpr(
            *logs.LINE_KEY,
            "workspace_id",
            "true AS is_driver",
            "collected_at",
            "message AS line",
        )
        return _enrich_listener_events(lines, resources)

    def _table(self, name: str) -> DataFrame:
        """Read any stored table. A never-populated partitioned table is returned with no columns."""
        if keyed_table := KeyedTable.open(self._store, name):
            return keyed_table.read()
        try:
            return self._store.read(name)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.spark.range(0).drop("id")
