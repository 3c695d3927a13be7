"""Count entities by state into one wide row per workspace."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_states(
    entities_df: DataFrame,
    workspaces_df: DataFrame,
    states_by_entity: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return one row per workspace, with a `<state>_<entity>` count for each listed pair.

    Args:
        entities_df: The rows to count, with `workspace_id`, `entity` and `state`.
        workspaces_df: Additional `workspace_id` values to include, even if all counts are zero.
        states_by_entity: The states to count for each entity type.
    """
    counts = [
        F.expr(
            f"count_if(entity = '{entity}' AND state = '{state}') AS {state.lower()}_{entity}"
        )
        for entity, states in states_by_entity.items()
        for state in states
    ]
    combined_df = entities_df.unionByName(
        workspaces_df.select("workspace_id"), allowMissingColumns=True
    )
    return combined_df.groupBy("workspace_id").agg(*counts)
