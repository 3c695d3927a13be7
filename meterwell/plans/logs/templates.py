"""Mine templates from log messages to help detect new error types.

Numbers and ids are first masked by regex, giving a normalized message (`shape`). The remaining
variable tokens are identified by frequency, following Vaarandi, "A Data Clustering Algorithm for
Mining Patterns From Event Logs" (2003): among shapes with the same level, length and first token,
a token that is rare at its position is a parameter. No pairwise message comparison is needed.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.log_formats import LOG_LINE_FORMATS, has_log_type
from meterwell.operators.joins import lookup_large
from meterwell.plans.logs.records import deduplicate_lines, parse_headers
from meterwell.session import checkpoint_dataframe
from meterwell.settings import DEFAULT_AS_OF, require
from meterwell.sources.tables import read_table

WILDCARD = "<*>"

# Matches a UUID, a hex literal, a long hex string containing a digit, or a decimal number.
_VARIABLE_PATTERN = (
    r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b"
    r"|\b0x\p{XDigit}++\b"
    r"|\b(?=[a-fA-F]*+\d)\p{XDigit}{8,}+\b"
    r"|\d++(?:\.\d++)*+"
)
_SHAPE_KEY = ["level", "shape"]


def learn_templates(shapes: DataFrame, variety: int = 5) -> DataFrame:
    """Return the `template` for each distinct `level` and `shape` that shares one with others.

    A token is a parameter if it appears at that position in at most 1/`variety` of the shapes in
    its group. A template must match at least `variety` shapes and leave at least half of its tokens
    unmasked, so that a message is never merged into a template just because it is rare.
    """
    tokenized_shapes = shapes.selectExpr(
        "*",
        "unhex(md5(concat(level, ' ', shape))) AS shape_id",
        "split(shape, ' ') AS words",
    )
    tokens = tokenized_shapes.selectExpr(
        "shape_id",
        "concat_ws(' ', level, string(array_size(words)), md5(words[0])) AS kind",
        "words",
    ).selectExpr("shape_id", "kind", "posexplode(words) AS (position, word)")

    token_key = ["kind", "position", "word"]
    token_counts = tokens.groupBy(*token_key).agg(F.count("*").alias("shapes"))
    group_sizes = token_counts.filter("position = 0").selectExpr(
        "kind", "shapes AS kind_shapes"
    )
    parameter_tokens = lookup_large(
        token_counts, group_sizes, ["kind"], "inner"
    ).filter(f"shapes * {variety} <= kind_shapes")
    parameter_positions = (
        lookup_large(
            tokens, parameter_tokens.select(*token_key), token_key, "left_semi"
        )
        .groupBy("shape_id")
        .agg(F.collect_set("position").alias("varying"))
    )

    masked_tokens = f"transform(words, (word, at) -> IF(array_contains(varying, at), '{WILDCARD}', word))"
    candidates = checkpoint_dataframe(
        tokenized_shapes.join(parameter_positions, "shape_id")
        .filter("2 * array_size(varying) <= array_size(words)")
        .selectExpr(*_SHAPE_KEY, f"array_join({masked_tokens}, ' ') AS template")
    )
    frequent_templates = (
        candidates.groupBy("level", "template")
        .count()
        .filter(F.col("count") >= variety)
    )
    return lookup_large(
        candidates, frequent_templates, ["template", "level"], "left_semi"
    )


def count_templates(messages: DataFrame, variety: int = 5) -> DataFrame:
    """Count template occurrences per cluster, with first and last seen times and an example.

    `messages` must have `cluster_id`, `level` (empty string if missing), `seen_at` and `message`.
    """
    shape = F.trim(
        F.regexp_replace(
            F.regexp_replace("message", _VARIABLE_PATTERN, WILDCARD), r"\s+", " "
        )
    )
    agg_exprs = [
        F.sum("occurrences").alias("occurrences"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
    ]
    shape_counts = checkpoint_dataframe(
        messages.withColumn("shape", shape)
        .selectExpr(
            "cluster_id",
            *_SHAPE_KEY,
            "1L AS occurrences",
            "seen_at AS first_seen",
            "seen_at AS last_seen",
            "message AS example",
        )
        .groupBy("cluster_id", *_SHAPE_KEY)
        .agg(*agg_exprs)
    ).filter("shape != ''")
    templates = learn_templates(shape_counts.select(*_SHAPE_KEY).distinct(), variety)
    return (
        lookup_large(shape_counts, templates, _SHAPE_KEY)
        .groupBy(
            "cluster_id", "level", F.coalesce("template", "shape").alias("template")
        )
        .agg(*agg_exprs)
    )


def log_message_templates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, variety: int = 5
) -> DataFrame:
    """Return per-cluster counts of the message templates in Spark driver and executor logs.

    `clusters` counts the clusters that logged a template. `is_new` is true if none logged it
    earlier than the day before `as_of`. Lines without a timestamp fall back to `collected_at`.
    """
    require(variety >= 2, "variety must be at least 2")
    is_console_log = reduce(
        or_,
        (has_log_type(name) for log_types in LOG_LINE_FORMATS for name in log_types),
    )
    lines = deduplicate_lines(
        read_table(spark, data_dir, "log_lines").filter(is_console_log)
    )
    messages = parse_headers(lines, any_form=True).selectExpr(
        "cluster_id",
        "coalesce(upper(level), '') AS level",
        "coalesce(log_time, collected_at) AS seen_at",
        "message",
    )
    counts = checkpoint_dataframe(count_templates(messages, variety))
    template_stats = counts.groupBy("template", "level").agg(
        F.count("*").alias("clusters"),
        (F.to_date(F.min("first_seen")) >= as_of - timedelta(days=1)).alias("is_new"),
    )
    return lookup_large(counts, template_stats, ["template", "level"]).selectExpr(
        "cluster_id",
        "nullif(level, '') AS level",
        "xxhash64(level, template) AS template_id",
        "template",
        "occurrences",
        "first_seen",
        "last_seen",
        "example",
        "clusters",
        "is_new",
    )
