import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskweave.llm import packing
from riskweave.llm.packing import (
    assemble_sequences,
    non_negative_least_squares,
    pack,
    plan_layouts,
)
from riskweave.llm.tokenization import (
    Encoder,
    default_tokenizer_file,
    merge_ranks,
    token_pieces,
)
from riskweave.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_ROWS, SYLLABLES, documents, random_text
from tests.support import assert_same_rows, make_df

PIECES = [*"  \n\t.,'1aBé×中😀\x00\x1c\x85  ", "'s", "the", "<|endoftext|>"]
LENGTH_COLUMNS = "doc_id long, piece int, length long"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(0)
    tokenizer_json = tokenizer.to_str()
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(14))) for _ in range(5_000)]
    texts += [random_text(rng, 3_000, lang).title() for lang in SYLLABLES]
    ranks = merge_ranks(tokenizer_json)
    actual = (
        Encoder(tokenizer_json, ranks).encode(pa.array(texts)).to_arrow().to_pylist()
    )
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (ranks is not None) == name.startswith("byte")


@pytest.mark.parametrize("sizes", [[[0]], [[0], [5, 0], [], [0, 0], [90_000, 3], [7]]])
def test_batches_with_shared_words_match_reference_tokenizer(sizes):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    rng = random.Random(2)
    batches = [
        [" ".join(f"ka{rng.randrange(50_000)}" for _ in range(size)) for size in batch]
        for batch in sizes
    ]
    encoder = Encoder(tokenizer.to_str(), merge_ranks(tokenizer.to_str()))
    encoded_batches = encoder.encode_batches(
        [pa.array(texts, pa.string()) for texts in batches]
    )
    for texts, ids in zip(batches, encoded_batches, strict=True):
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert ids.to_arrow().to_pylist() == [encoding.ids for encoding in expected]


def test_least_squares_solution_is_optimal():
    rng = np.random.default_rng(0)
    matrix = rng.random((30, 80))
    target = 5 * rng.random(30)
    solution = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert solution.min() == 0 and gradient.max() < 1e-7
    assert np.abs(gradient[solution > 0]).max() < 1e-7


@pytest.mark.parametrize("scale", [1, 10**7])
def test_packing_plan_is_near_optimal_bounded_and_mostly_pattern_based(scale):
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 30_000).astype(int) % 2048 + 1
    histogram = {
        length: count * scale for length, count in Counter(lengths.tolist()).items()
    }
    pattern_layouts, residual_layouts = plan_layouts(histogram, 2048)
    packed_counts = Counter()
    for layout, repeats in pattern_layouts + residual_layouts:
        assert sum(layout.elements()) <= 2048
        packed_counts.update(
            {length: count * repeats for length, count in layout.items()}
        )
    sequence_counts = [
        sum(repeats for _, repeats in layouts)
        for layouts in (pattern_layouts, residual_layouts)
    ]
    assert (
        packed_counts == histogram
        and len(pattern_layouts + residual_layouts) < 3 * 2048
    )
    assert sum(sequence_counts) < 1.003 * scale * lengths.sum() / 2048
    assert sequence_counts[0] > 10 * sequence_counts[1]


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    texts = [random_text(rng, rng.randrange(40)) for _ in range(150)] + [
        random_text(rng, 9_000)
    ]
    texts += [" a" * size for size in (62, 63, 64, 127)] + ["tie"] * 90
    docs = [*enumerate(texts), *EDGE_CASE_ROWS]
    packed_df = materialize(pack(token_pieces(documents(spark, docs), capacity=64), 64))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    expected = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected.append(
                (doc_id, piece, max(end - 64, 0), ids[max(end - 64, 0) : end])
            )
    actual, used_offsets = [], defaultdict(list)
    for row in packed_df.collect():
        actual.append(
            (*row[:3], sequences[row.sequence_id][row.offset : row.offset + row.length])
        )
        used_offsets[row.sequence_id] += range(row.offset, row.offset + row.length)
    assert_same_rows(actual, expected)
    assert all(
        sorted(used_offsets[n]) == list(range(len(ids)))[:64]
        for n, ids in sequences.items()
    )
    assert len(sequences) <= 1.02 * sum(map(len, sequences.values())) / 64


def test_slot_join_fan_out_is_bounded_for_skewed_lengths(spark):
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 20_000).astype(int) % 2048 + 1
    histogram = Counter(lengths.tolist() + [1] * 10_000)
    pattern_layouts, residual_layouts = plan_layouts(histogram, 2048)
    positions_df = spark.range(histogram.total()).toDF("position")
    candidates_df = packing._join_candidate_slots(
        positions_df, packing._build_slot_table(pattern_layouts + residual_layouts)
    )
    assert candidates_df.count() < 2.2 * histogram.total()
    matched_df = candidates_df.where(
        "position BETWEEN first_position AND first_position + pieces - 1"
    )
    assert (
        matched_df.count()
        == matched_df.select("position").distinct().count()
        == histogram.total()
    )


def test_extra_columns_pass_through_despite_name_collisions(spark):
    names = "row serial position stretch number pieces first_position sequence_id offset".split()
    rows = [(1, 0, 40), (1, 0, 40), (None, None, 24), (2, 0, 24)]
    input_df = make_df(spark, rows, LENGTH_COLUMNS).withColumns(
        {name: F.lit(name) for name in names}
    )
    packed_df = pack(input_df, 64)
    assert packed_df.columns == input_df.columns
    offsets = {40: 0, 24: 40}
    expected = [(*row, *names[:-2], offsets[row[2]]) for row in rows]
    assert_same_rows(packed_df.drop("sequence_id"), expected)


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack(make_df(spark, [(1, 0, length)], LENGTH_COLUMNS), 64)


def test_empty_table(spark):
    assert pack(token_pieces(documents(spark, []))).isEmpty()
