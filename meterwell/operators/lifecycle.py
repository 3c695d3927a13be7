"""Turn one row per entity into its `start` and `complete` events."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.operators.snapshots import first_per_key


def build_lifecycle_events(
    entities: DataFrame,
    *,
    start_at: Column,
    complete_at: Column,
    outcome: Collection[str],
) -> DataFrame:
    """Emit up to two events per entity in one pass, adding the columns `event` and `event_ms`.

    Args:
        start_at: Start time in epoch milliseconds, or null to emit no start event.
        complete_at: The same for completion. Each feed applies its own time window through these
            two expressions.
        outcome: Columns whose values are only known on completion. They are null on start events.
    """
    event_times = F.create_map(F.lit("start"), start_at, F.lit("complete"), complete_at)
    events = entities.select("*", F.explode(event_times).alias("event", "event_ms"))
    return events.filter("event_ms IS NOT NULL").selectExpr(
        *(
            (
                f"IF(event = 'complete', {name}, NULL) AS {name}"
                if name in outcome
                else name
            )
            for name in events.columns
        )
    )


def find_open_entities(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest `start` event for each entity that has no `complete` event."""
    completions_first = [F.asc("event"), F.desc("event_ms")]
    return first_per_key(events, keys, completions_first).filter("event = 'start'")
