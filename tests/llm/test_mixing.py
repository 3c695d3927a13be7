import random
from collections import Counter

import numpy as np
import pytest

from meterwell.llm import mixing
from meterwell.llm.mixing import (
    MixConfig,
    alternating_weights,
    compute_capped_targets,
    mix_sources,
    permute_indices,
    source_mix,
    count_sampled_tokens,
)
from tests.llm.texts import EDGE_CASE_TEXTS, random_text
from tests.rows import values

SMALL_RECIPE = MixConfig(block_tokens=8, shard_blocks=16)


@pytest.fixture
def sourced(spark, cluttered):
    schema = "doc_id long, source string, text string"
    return lambda rows: cluttered(spark.createDataFrame(rows, schema))


def test_excess_over_source_cap_is_redistributed():
    sizes = np.array([10, 100, 0, 290])
    assert list(compute_capped_targets(sizes, np.array([3, 1, 2, 1]), MixConfig())) == [
        20,
        200,
        0,
        380,
    ]
    assert list(compute_capped_targets(sizes, np.array([1, 1, 1, 0]), MixConfig())) == [
        20,
        200,
        0,
        0,
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1000])
def test_each_key_produces_valid_permutation(size):
    indices = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    perm_a, perm_b = (
        permute_indices(indices, sizes, np.full(size + 1, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(indices) and perm_a[-1] == size
    assert size < 16 or np.mean(perm_a == perm_b) < 0.3


def test_blocks_match_source_spans_and_meet_token_targets(sourced, configure):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(60)) for _ in range(200)),
    ]
    rows = [
        (n, rng.choice(["a", "B", "é", None]), text) for n, text in enumerate(texts)
    ]
    rows += [
        (300, "long", random_text(rng, 9000)),
        (301, "tiny", "x y z"),
        (302, "wordless", ""),
    ]
    words_by_doc = {doc_id: (text or "").encode().split() for doc_id, _, text in rows}
    mix = mix_sources(sourced(rows), alternating_weights, SMALL_RECIPE)
    blocks = mix.blocks.collect()

    position_counts = Counter()
    tokens_by_source = Counter()
    for block in blocks:
        positions = [
            (span.doc_id, span.start + n)
            for span in block.spans
            for n in range(span.length)
        ]
        assert block.text.encode().split() == [
            words_by_doc[doc_id][pos] for doc_id, pos in positions
        ]
        assert 0 < len(positions) == block.n_tokens <= 8
        position_counts.update(positions)
        tokens_by_source[block.source] += block.n_tokens
    assert max(position_counts.values()) == 2
    assert sum(block.n_tokens < 8 for block in blocks) <= 2 * len(tokens_by_source)
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    blocks_per_shard = Counter(
        block.shard for block in blocks if block.source == "long"
    )
    assert len(set(blocks_per_shard.values())) > 4

    tokens_by_doc = Counter(doc_id for doc_id, _ in position_counts.elements())
    for row in count_sampled_tokens(mix, SMALL_RECIPE).collect():
        assert (row.size, row.taken) == (
            len(words_by_doc[row.doc_id]),
            tokens_by_doc[row.doc_id],
        )
        assert tokens_by_source[row.source] == round(row.target)

    configure({"spark.sql.shuffle.partitions": "3"})
    repartitioned_mix = mix_sources(
        sourced(rows[::-1]).repartition(5), alternating_weights, SMALL_RECIPE
    )
    assert sorted(repartitioned_mix.blocks.collect()) == sorted(blocks)


def test_sources_are_weighted_in_code_point_order_and_all_rows_are_counted(sourced):
    rows = [(None, source, "w " * 60) for source in (None, "a", "B") for _ in range(2)]
    config = MixConfig(total_share=1, block_tokens=8)
    token_counts_df = count_sampled_tokens(
        mix_sources(sourced(rows), alternating_weights, config), config
    )
    assert values(
        token_counts_df.groupBy("source", "source_size", "target").sum("taken")
    ) == [
        (None, 120, 120.0, 120),
        ("B", 120, 180.0, 180),
        ("a", 120, 60.0, 60),
    ]


def test_sample_corpus_is_upsampled_by_50_percent(spark, sample_dir):
    mix_pdf = source_mix(spark, sample_dir).toPandas()
    assert mix_pdf["taken"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum(), abs=10)
    assert (
        mix_pdf["doc_id"].is_unique and (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_no_blocks(sourced, rows):
    mix = mix_sources(sourced(rows), alternating_weights)
    assert values(mix.blocks) == []
    assert values(count_sampled_tokens(mix), "target", "taken") == [(0.0, 0)] * len(
        rows
    )


def test_rejects_too_many_sources(sourced, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        mix_sources(sourced([(1, "a", "x"), (2, "b", "y")]), alternating_weights)
