"""Find document boundaries in unindexed flat token files and count the tokens per document.

Each file is an array of fixed-width token ids, with a separator id that ends a document. Files are
read in blocks distributed across tasks, so one huge file parallelizes as well as many small ones.
Each block emits only its separator positions. A prefix scan over the block summaries then computes
the number of preceding documents and the start offset of the first document for each block.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.ordered import greatest, running, total
from meterwell.session import checkpoint_dataframe

_BLOCKS_PER_TASK = 16
_BLOCKS_PER_STRETCH = 4096


@dataclass(frozen=True)
class TokenFormat:
    """Binary layout and read options for a token file.

    Attributes:
        separator: The end-of-document token id.
        dtype: The NumPy dtype of a token id, including byte order.
        block_tokens: The number of tokens a task holds in memory at a time.
    """

    separator: int
    dtype: str = "<u2"
    block_tokens: int = 2**22


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List `path` and `n_bytes` for the files in a directory or glob, without opening them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.selectExpr("_metadata.file_path AS path", "length AS n_bytes")


def _find_separators(
    batches: Iterator[pa.RecordBatch], layout: TokenFormat
) -> Iterator[pa.RecordBatch]:
    bytes_per_token = np.dtype(layout.dtype).itemsize
    for block in (block for batch in batches for block in batch.to_pylist()):
        token_offset = block["block"] * layout.block_tokens
        n_tokens = min(layout.block_tokens, block["file_tokens"] - token_offset)
        filesystem, path = FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", block["path"])
        )
        with filesystem.open_input_file(path) as file:
            data = file.read_at(
                n_tokens * bytes_per_token, token_offset * bytes_per_token
            )
        tokens = np.frombuffer(data, layout.dtype, n_tokens)
        ends = token_offset + np.flatnonzero(tokens == layout.separator)
        yield pa.RecordBatch.from_pylist([block]).append_column(
            "ends", pa.array([ends])
        )


def _scan_blocks(files: DataFrame, layout: TokenFormat) -> DataFrame:
    bytes_per_token = np.dtype(layout.dtype).itemsize
    last_block = F.expr(f"(file_tokens - 1) div {layout.block_tokens}")
    blocks = (
        files.groupBy("path")
        .agg(F.expr(f"max(n_bytes) div {bytes_per_token} AS file_tokens"))
        .filter("path IS NOT NULL AND file_tokens > 0")
        .withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
    )
    n_tasks = max(
        math.ceil(blocks.count() / _BLOCKS_PER_TASK),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return blocks.repartition(n_tasks, "path", "block").mapInArrow(
        partial(_find_separators, layout=layout),
        "path string, file_tokens long, block long, ends array<long>",
    )


def index_documents(files: DataFrame, layout: TokenFormat) -> DataFrame:
    """Return one row per document: `path`, `doc_no`, `start`, `n_tokens` and `terminated`.

    `files` has the schema of `list_token_files`, with paths that PyArrow can open. `doc_no` and
    `start` are zero-based within each file, and `n_tokens` excludes the separator.

    Consecutive separators produce an empty document. Tokens after the last separator form a
    document with `terminated` false; a trailing partial token is ignored. Empty files and rows with
    a null path or size are skipped, and paths are deduplicated. A document may span any number of
    blocks, extra columns are ignored, and empty input returns no rows.
    """
    blocks = checkpoint_dataframe(_scan_blocks(files, layout))
    block_offsets = running(
        blocks.selectExpr(
            "path", "block", "size(ends) AS n_ends", "array_max(ends) AS last_end"
        ),
        {"docs_before": total("n_ends"), "end_before": greatest("last_end")},
        keys=["path"],
        order=["block"],
        block=F.expr(f"block div {_BLOCKS_PER_STRETCH}"),
        inclusive=False,
    )
    is_last_block = (F.col("block") + 1) * layout.block_tokens >= F.col("file_tokens")
    has_unterminated_doc = is_last_block & F.expr(
        "coalesce(last_end, end_before, -1) < file_tokens - 1"
    )
    ends = F.when(
        has_unterminated_doc, F.array_append("ends", F.col("file_tokens"))
    ).otherwise(F.col("ends"))
    start = F.expr("coalesce(get(ends, at - 1), end_before, -1) + 1")
    return (
        blocks.join(block_offsets.hint("merge"), ["path", "block"])
        .select("*", F.posexplode(ends).alias("at", "end"))
        .select(
            "path",
            (F.col("docs_before") + F.col("at")).alias("doc_no"),
            start.alias("start"),
            (F.col("end") - start).alias("n_tokens"),
            (F.col("end") < F.col("file_tokens")).alias("terminated"),
        )
    )
