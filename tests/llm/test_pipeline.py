"""Tests for each pipeline stage, using a corpus seeded with cases that target it."""

import random

import pytest

import corpus_pipeline
from hearthledger.sources.workspace import materialise
from tests.llm.support import (
    make_noisy_df,
    collect_by_id,
    replace_random_words,
    generate_words,
    write_data_folder,
)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rng = random.Random(1)
    texts = {
        doc_id: generate_words(rng, 200, ["aa", "dd"][doc_id % 2])
        for doc_id in range(20)
    }
    benchmark_words = generate_words(rng, 30)
    texts |= {
        20: ["123", "456"],
        22: replace_random_words(rng, texts[0], 2),
        24: texts[2],
        26: ["kept", *texts[4][:60], "too"],
        28: texts[6][:70],
        30: generate_words(rng, 100) + benchmark_words[15:] + benchmark_words[:15],
        32: generate_words(rng, 20_000),
    }
    texts = {doc_id: " ".join(words) for doc_id, words in texts.items()}
    rows = [
        (doc_id, text, ["aa", "dd"][doc_id % 2], "web", len(text))
        for doc_id, text in texts.items()
    ]
    rows += [(34, " ".join(generate_words(rng, 30))), (36, None), (38, "", "aa")]
    data_dir = tmp_path_factory.mktemp("planted")
    return rows, write_data_folder(
        data_dir, documents=rows, benchmark=[(1, " ".join(benchmark_words))]
    )


def test_each_stage_removes_only_targeted_documents(spark, planted):
    rows, data_dir = planted
    docs = make_noisy_df(spark, "documents", rows)
    remaining_ids = {row[0] for row in rows}
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialise(stage(spark, docs, data_dir), name)
        assert result_df.dtypes == docs.dtypes
        docs, output_by_id = result_df, collect_by_id(result_df)
        dropped_by_stage[name], remaining_ids = (
            remaining_ids - output_by_id.keys(),
            set(output_by_id),
        )
    assert dropped_by_stage == {
        "language_id": {20, 36, 38},
        "near_duplicates": {22, 24},
        "substring_dedup": {28},
        "decontamination": {30},
    }
    assert output_by_id[26][:6] == (26, "kept too", "aa", "web", 8, "clash")
    assert [output_by_id[doc_id][:5] for doc_id in range(20)] == rows[:20]
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == remaining_ids

    corpus_pipeline.main([data_dir, "--output", f"{data_dir}/sequences"], spark)
    sequences = collect_by_id(
        spark.read.parquet(f"{data_dir}/sequences"), "sequence_id"
    )
    assert sum(len(sequence.pieces) for sequence in sequences.values()) == len(chunks)
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path)).collect() == []
