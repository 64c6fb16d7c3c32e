import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm.arrays import Words, shingles
from riskweave.llm.corpus import map_batches, sanitised_text
from tests.llm.samples import shingle_set, split_words
from tests.support import make_df

PIECES = ["a", "A", "é", "É", "\x00", "abcdefgh", " ", " ", " ", "\n", "\x0b"]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=30).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    word_hashes = Words.of(pa.array(texts, pa.string())).hashes()
    words = [word for text in texts for word in split_words(text)]
    assert word_hashes.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, word_hashes.values)))
        == len(set(words))
        == len(set(word_hashes.values))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    shingle_hashes = shingles(
        Words.of(pa.array(texts, pa.string())).hashes(), width
    ).distinct()
    actual = shingle_hashes.to_arrow().to_pylist()
    expected = [shingle_set(split_words(text), width) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    overlaps = [len(set(a) & set(b)) for a in actual for b in actual]
    assert overlaps == [len(a & b) for a in expected for b in expected]


def test_map_batches_bounds_batch_size_and_preserves_all_rows(spark):
    df = make_df(
        spark, [("x" * n,) for n in [*range(40), 500, 0]] + [(None,)], "text string"
    )

    def get_text_lengths(batch):
        return [[[len(text) for text in batch["text"].to_pylist()]]]

    actual = map_batches(
        df.select(sanitised_text()), get_text_lengths, "sizes array<long>", 100
    ).collect()
    assert sorted(n for row in actual for n in row.sizes) == [0, 0, *range(40), 500]
    assert all(sum(row.sizes[1:]) < 100 for row in actual)
