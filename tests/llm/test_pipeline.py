"""The test documents use a nonsense word as a placeholder for toxic content."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import random_text, random_words
from tests.rows import values


@pytest.fixture
def corpus(spark, documents, tmp_path):
    def write_corpus(
        texts: list, labels: list[tuple], benchmark_items: list[tuple]
    ) -> str:
        tables = {
            "documents": documents(texts).withColumns(
                {"source": F.expr("string(doc_id % 3)"), "n_chars": F.length("text")}
            ),
            "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
            "benchmark": spark.createDataFrame(
                benchmark_items, "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_stages_remove_expected_documents_and_pipeline_is_resumable(
    spark, corpus, store_dir
):
    rng = random.Random(1)
    texts = {n: random_text(rng, 30) + " grrk" * (n % 4 == 1) for n in range(400)}
    benchmark_text = random_text(rng, 12)
    words = random_words(rng, 30_000)
    texts |= {
        400: texts[0],
        401: f"{texts[2]}\nA line of its own",
        402: f"Answer: {benchmark_text}, etc.",
    }
    texts |= {
        403: " ".join(words),
        404: " ".join(words[:9000]) + "\n" + " ".join(words[9000:]),
    }
    texts |= {405: None, 406: "", None: "Without an id"}
    labels = [(n, int(n % 4 == 1)) for n in range(300)]
    data_dir = corpus([*texts.items(), (3, texts[3])], labels, [(1, benchmark_text)])

    blocks = corpus_pipeline.run(spark, data_dir, store_dir).collect()

    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids_by_stage = [set(range(1, 400, 4)), {400}, {404}, {402}]
    for (stage_name, _), expected in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        output_df = spark.read.parquet(f"{store_dir}/{stage_name}")
        retained_docs = dict(values(output_df, "doc_id", "text"))
        assert (
            dict(values(input_df, "doc_id", "text")).keys() - retained_docs.keys()
            == expected
        ), stage_name
        assert output_df.dtypes == input_df.dtypes
        input_df = output_df
    assert retained_docs[401] == "A line of its own" and input_df.count() == len(
        retained_docs
    )
    assert {
        doc_id for block in blocks for doc_id in block.doc_ids
    } == retained_docs.keys() - {405, 406}

    output_files = sorted(Path(store_dir).rglob("*"))
    assert sorted(corpus_pipeline.run(spark, data_dir, store_dir).collect()) == sorted(
        blocks
    )
    assert sorted(Path(store_dir).rglob("*")) == output_files


def test_empty_corpus_produces_empty_mix(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [], [])).collect() == []
