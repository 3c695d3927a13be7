import random

import numpy as np
import pytest

from meterwell.llm import token_counts
from meterwell.llm.token_counts import TokenFormat, index_documents, list_token_files
from tests.rows import values

END = 0x0101


def _expected_chunks(tokens: list[int]) -> list[tuple]:
    chunks, start = [], 0
    for pos, token in enumerate(tokens):
        if token == END:
            chunks.append((len(chunks), start, pos - start, True))
            start = pos + 1
    return chunks + [(len(chunks), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64)]
)
def test_indexes_documents_across_block_boundaries(
    spark, tmp_path, cluttered, monkeypatch, dtype, block_tokens
):
    monkeypatch.setattr(token_counts, "_BLOCKS_PER_STRETCH", 4)
    # When adjacent, the first two token IDs contain the separator's bytes at an unaligned offset.
    tokens_by_file = {
        "mixed": random.Random(1).choices([0x0100, 0x0001, 7, END], k=300),
        "long": [*[5] * 200, END, *[6] * 23, END],
        "ends": [END] * 14,
        "open": [3] * 14,
        "empty": [],
    }
    token_dir = tmp_path / "with space"
    token_dir.mkdir()
    for name, tokens in tokens_by_file.items():
        (token_dir / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x01" * (name == "open")
        )

    files_df = list_token_files(spark, str(tmp_path))
    invalid_df = spark.createDataFrame(
        [(None, 8), ("nowhere", None)], "path string, n_bytes long"
    )
    files_df = cluttered(files_df.union(files_df).union(invalid_df))
    index_df = index_documents(files_df, TokenFormat(END, dtype, block_tokens))
    actual = values(index_df, "substring_index(path, '/', -1)", *index_df.columns[1:])
    assert actual == [
        (name, *chunk)
        for name in sorted(tokens_by_file)
        for chunk in _expected_chunks(tokens_by_file[name])
    ]


def test_empty_directory_has_no_documents(spark, tmp_path):
    assert (
        values(
            index_documents(list_token_files(spark, str(tmp_path)), TokenFormat(END))
        )
        == []
    )
