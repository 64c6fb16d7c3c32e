"""Test join-based encoding and decoding against the tokenizers library. All texts are synthetic."""

import json
import os
import random
import sys
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskweave.llm.tokenization import default_tokenizer_file
from riskweave.llm.word_table import (
    BytePairs,
    decode,
    encode,
    split_words,
    build_word_table,
)
from riskweave.session import setting
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_same_rows, physical_plan

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u180e'sé1٣½.<|>中😀\u0301\x00",
    *[
        "  ",
        "'ll",
        "'S",
        "'re",
        " the",
        "<|endoftext|>",
        "<|endof",
        "\U00031350",
        "\U00011f50",
    ],
]


@pytest.fixture(scope="module")
def bpe():
    return BytePairs.load()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.mark.parametrize("common_words", [0, 40, 10**6])
def test_ids_match_tokenizer_and_round_trip_for_any_broadcast_size(
    spark, bpe, tokenizer, common_words
):
    rng = random.Random(common_words)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))) for n in range(1_500)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (1, random_text(rng, 30_000, "bb")),
        (2, "x" * 20_000),
        (3, " " * 20_000 + "y"),
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "97"):
        encoded_df = encode(documents(spark, rows), bpe, common_words)
        actual = decode(
            encoded_df.withColumn("kept", F.col("ids")),
            bpe,
            ["doc_id", "kept", "packed"],
        )
        actual = actual.collect()
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, np.array(ids, "<u4").tobytes(), text or ""))
    assert_same_rows(actual, expected)


def test_word_boundaries_are_subset_of_pre_tokenizer_boundaries(tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    samples = (f"a{char}1{char}!{char} b" for char in map(chr, code_points))
    texts = list(map("".join, batched(samples, 99)))
    for text, words in zip(
        texts, split_words(pa.array(texts), ()).to_pylist(), strict=True
    ):
        end_offsets = {
            end for _, (_, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        }
        assert "".join(words) == text and end_offsets.issuperset(
            accumulate(map(len, words))
        )


def test_splits_words_by_character_class(bpe):
    actual = split_words(
        pa.array(["It's  42%, 中文。x<|endoftext|>y z", ""]), bpe.added
    )
    expected_words = ["It", "'s", "  42", "%,", " 中文", "。", "x<|endoftext|>y", " z"]
    assert actual.to_pylist() == [expected_words, []]


def test_each_distinct_word_has_one_row(spark, bpe, tokenizer):
    words_df = build_word_table(
        documents(spark, [(1, "kato kato kato."), (2, "kato kato")]), bpe
    )
    assert_same_rows(
        words_df,
        [
            (word, n, np.array(tokenizer.encode(word).ids, "<u2").tobytes())
            for word, n in [("kato", 2), (" kato", 3), (".", 1)]
        ],
    )


def test_decode_matches_tokenizer_for_arbitrary_ids(spark, bpe, tokenizer):
    rng = random.Random(0)
    id_pool = [*range(94, 256), 0, 1_000, 50_256, 50_257, 10**6]
    id_sequences = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(3_000)]
    rows = [*enumerate(id_sequences), (None, None), (-1, [None, -5, 64])]
    decoded_df = decode(documents(spark, rows, "doc_id long, ids array<long>"), bpe)
    expected_texts = tokenizer.decode_batch(id_sequences, skip_special_tokens=False)
    assert_same_rows(decoded_df, [*enumerate(expected_texts), (None, ""), (-1, "a")])
    assert "Exchange" not in physical_plan(decoded_df)


def test_handles_invalid_utf8_and_empty_input(spark, bpe):
    invalid_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
    assert_same_rows(decode(encode(invalid_df, bpe), bpe), [(0, "a\ufffdb")])
    assert decode(encode(documents(spark, []), bpe), bpe).collect() == []


def test_rejects_unsupported_tokenizers(tokenizer, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairs.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    config = json.loads(tokenizer.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        BytePairs.load(str(tmp_path / "spaced.json"))
