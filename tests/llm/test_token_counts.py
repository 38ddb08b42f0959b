"""Tests for token counts against the tokenizer libraries, and for caching across runs."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from hearthledger.llm import tokenizer as tokenizer_module
from hearthledger.llm.token_counts import count_tokens
from hearthledger.llm.tokenizer import Tokenizer
from hearthledger.sources.store import VersionedStore
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    generate_words,
    assign_ids_with_edge_cases,
)
from tests.support import collect_rows, stopped_before_commit


def load_reference_encoder(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: model.encode(text, add_special_tokens=False).ids


def test_counts_match_both_reference_tokenizers_with_shared_cache(spark, tmp_path):
    rng = random.Random(1)
    texts = assign_ids_with_edge_cases(
        [generate_words(rng, 20_000), *[generate_words(rng, 30, "dd")] * 3]
    )
    for name, wordwise in [("byte_bpe_50k.json", True), ("piece_bpe_32k.model", False)]:
        counts_df = count_tokens(
            make_corpus(spark, texts), Tokenizer(name, wordwise=wordwise), tmp_path
        )
        encode = load_reference_encoder(name)
        assert {
            doc_id: row[1:] for doc_id, row in collect_by_id(counts_df).items()
        } == {
            doc_id: (len((text or "").encode()), len(encode(text or "")), False)
            for doc_id, text in texts.items()
        }


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer = Tokenizer("byte_bpe_50k.json")
    count_tokens(
        make_corpus(spark, {1: "a b", 2: "a b", 3: None, 4: ""}), tokenizer, tmp_path
    )
    next_batch_df = make_corpus(spark, {5: "a b", 6: "a b c", 7: "a b c"})
    with stopped_before_commit():
        count_tokens(next_batch_df, tokenizer, tmp_path)
    counts_df = count_tokens(next_batch_df, tokenizer, tmp_path)
    assert sorted(collect_rows(counts_df)) == [
        (5, 3, 2, True),
        (6, 5, 3, False),
        (7, 5, 3, False),
    ]
    history_df = VersionedStore(spark, tmp_path).history("counts")
    assert sorted(collect_rows(history_df, "version", "n_tokens")) == [
        (1, 0),
        (1, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_wordwise_encoding_matches_reference_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizer_module, "_REMEMBERED_BYTES", 100_000)
    rng = random.Random(2)
    fragments = [
        *"aBs1é×\u0301   \n\n\t\xa0\u2003\x1c\x85,.'!中Σİ",
        "'ll",
        "<|endoftext|>",
    ]
    encode = Tokenizer(name, wordwise=True).loader(spark)()
    reference_encode = load_reference_encoder(name)
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
        ]
        assert encode(pa.array(texts)).to_pylist() == [
            reference_encode(text) for text in texts
        ]


def test_wordwise_mode_rejects_tokenizer_that_merges_across_spaces():
    with pytest.raises(ValueError, match="word by word"):
        Tokenizer("piece_bpe_32k.model", wordwise=True)


def test_truncation_config_changes_digest_but_does_not_truncate(spark, tmp_path):
    name = "byte_bpe_50k.json"
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], name).read_bytes())
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    (tmp_path / name).write_text(json.dumps(config))
    modified_tokenizer = Tokenizer(name, tmp_path)
    assert modified_tokenizer.digest != Tokenizer(name).digest
    assert len(modified_tokenizer.loader(spark)()(pa.array(["a b c d"]))[0]) == 4
