"""Free-form tags, stored in a separate column so that a tag can never overwrite a field."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG_ENTRIES_TYPE = "array<struct<key:string,value:string>>"


def tag_map(tags: Mapping[str, str]) -> Column:
    """Convert configured tags to a map literal."""
    literals = [F.lit(text) for entry in tags.items() for text in entry]
    return F.create_map(*literals).cast("map<string,string>")


def _empty_if_null(entries: Column | str) -> Column:
    return F.coalesce(entries, F.array().cast(_TAG_ENTRIES_TYPE))


def tag_entries(tags: Column | str) -> Column:
    """Return a tag map's entries sorted by key, or an empty array for a null map."""
    return F.sort_array(_empty_if_null(F.map_entries(tags)))


def merge_tags(base: Column, overrides: Column) -> Column:
    """Merge two entry arrays, sorted by key. Values in `overrides` take precedence, even nulls."""
    base = _empty_if_null(base)
    base_only = F.filter(
        base, lambda entry: ~F.array_contains(overrides["key"], entry["key"])
    )
    return F.sort_array(
        F.when(F.array_size(overrides) > 0, F.concat(base_only, overrides)).otherwise(
            base
        )
    )
