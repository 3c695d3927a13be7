"""Pipeline that turns raw documents into a training data mix.

The stages filter toxic documents, deduplicate lines, remove near-duplicate documents and drop
documents that overlap the benchmark. The remaining documents are mixed by source into shards of
token blocks. Each stage reads the previous stage's output, and all but the last preserve the
columns of `documents`.

Null and empty texts pass every filter and add nothing to the mix. Duplicate rows are reduced to
one from the third stage on. Other columns pass through unchanged, and an empty corpus produces an
empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.llm.corpus import read_corpus
from meterwell.llm.decontamination import remove_contaminated
from meterwell.llm.duplicate_lines import remove_duplicate_lines
from meterwell.llm.mixing import alternating_weights, mix_sources
from meterwell.llm.near_duplicates import remove_near_duplicates
from meterwell.llm.toxicity import fit_toxicity, remove_toxic
from meterwell.llm.training import read_training_labels
from meterwell.session import new_work_dir
from meterwell.sources.folders import SUCCESS_MARKER_OPTIONS, exists, is_committed


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier and drop the documents it flags. Without labels, drop nothing."""
    return remove_toxic(
        docs, fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first. Drop documents that lose all their lines."""
    return remove_duplicate_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates that share 80% of their five-word shingles."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return remove_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources into token blocks, each with its shard, slot and document IDs."""
    blocks = mix_sources(docs, alternating_weights).blocks
    return blocks.withColumn("doc_ids", F.col("spans.doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix.

    Each stage is written to `<output_dir>/<name>`. `output_dir` defaults to a new subdirectory of
    the shared work directory. Passing the directory of an interrupted run resumes it after the
    last committed stage. Partial output is left in place, and the retry writes to a sibling path.
    """
    output_dir = output_dir or new_work_dir(spark)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        while exists(spark, path) and not is_committed(spark, path):
            path += "-again"
        if not exists(spark, path):
            stage(spark, docs, sf_dir).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                path
            )
        docs = spark.read.parquet(path)
    return docs
