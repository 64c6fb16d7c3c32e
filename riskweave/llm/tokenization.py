"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import string
from collections.abc import Container, Iterator, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskweave.llm.arrays import SPACE, Lists, sizes_to_offsets, concat_ranges
from riskweave.llm.corpus import (
    Columns,
    doc_id,
    map_partitions,
    split_batch,
    sanitised_text,
)

TOKENIZE_BYTES = 1 << 24

_TEXTS_PER_CALL = 2048
_WORDS_PER_CALL = 1 << 15
_DELIMITERS = b" .,;:!?\n"
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _encode(tokenizer: Tokenizer, texts: list[str]) -> Lists:
    values, sizes = [np.zeros(0, "<u4")], []
    for batch in batched(texts, _TEXTS_PER_CALL):
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        values.append(np.fromiter(chain.from_iterable(ids), "<u4"))
        sizes += map(len, ids)
    return Lists.of_sizes(np.concatenate(values), sizes)


def _byte_mask(data: bytes, byte_values: Container[int]) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_values for byte in range(256))), bool
    )


def _find_safe_splits(data: bytes) -> np.ndarray:
    """Return a mask of the offsets where the byte-level pre-tokenizer always splits.

    These fall between a letter and a delimiter, and before a space-prefixed word.
    """
    is_letter = _byte_mask(data, string.ascii_letters.encode())
    # Control characters and the UTF-8 leading bytes of all Unicode whitespace.
    maybe_space = _byte_mask(data, {*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3})
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_letter[:-1] & _byte_mask(data, _DELIMITERS)[1:]
    split_mask[:-2] |= _byte_mask(data, b" ")[:-1] & ~maybe_space[1:]
    return split_mask


def _dictionary_encode_words(
    batches: Sequence[pa.Array],
) -> tuple[pa.DictionaryArray, list[np.ndarray]]:
    """Return all words as one dictionary array, and each batch's per-text offsets into it."""
    words, batch_offsets, num_words = [], [], 0
    for texts in batches:
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        split_mask = _find_safe_splits(data)
        split_mask[text_starts] = True
        split_offsets = np.flatnonzero(split_mask)
        buffers = pa.py_buffer(split_offsets.astype(np.int32)), pa.py_buffer(data)
        words.append(pa.StringArray.from_buffers(len(split_offsets) - 1, *buffers))
        batch_offsets.append(num_words + np.searchsorted(split_offsets, text_starts))
        num_words += len(split_offsets) - 1
    return (
        pa.chunked_array(words, pa.string()).dictionary_encode().combine_chunks(),
        batch_offsets,
    )


def merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            model.get(affix)
            for affix in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token["lstrip"]
            or token["rstrip"]
            or set(_DELIMITERS) & set(token["content"].encode())
            for token in config["added_tokens"]
        )
    ):
        return None
    # In the vocabulary, printable bytes map to themselves and the remaining bytes follow in order.
    alphabet = sorted(ByteLevel.alphabet())
    ordered_bytes = sorted(range(256), key=lambda byte: chr(byte) not in alphabet)
    byte_decoder = dict(zip(map(ord, alphabet), ordered_bytes))
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = alphabet + merged_tokens
    if [model["vocab"].get(token) for token in tokens] != list(range(len(tokens))):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }


class Encoder:
    """A tokenizer wrapper that produces the same ids faster when ``merge_ranks`` are available.

    Such tokenizers never merge across words, so each distinct word is encoded only once per call.
    Latin-letter words need no further pre-tokenization and use tiktoken's faster merge loop.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self._whole = Tokenizer.from_str(tokenizer_json)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._by_word = ranks is not None
        if self._by_word:
            self._widths = np.array([len(token) for token in ranks])
            self._merges = tiktoken.Encoding(
                "words", pat_str="[^\\n]+", mergeable_ranks=ranks, special_tokens={}
            )

    def encode(self, texts: pa.Array) -> Lists:
        """Return the token ids of each text, without adding special tokens."""
        return next(self.encode_batches([texts]))

    def encode_batches(self, batches: Sequence[pa.Array]) -> Iterator[Lists]:
        """Yield token ids per batch. Batches share a word dictionary, but no working arrays."""
        if not self._by_word:
            yield from (_encode(self._whole, texts.to_pylist()) for texts in batches)
            return
        words, batch_offsets = _dictionary_encode_words(batches)
        starts = range(0, len(words.dictionary) or 1, _WORDS_PER_CALL)
        ids_by_word = pa.concat_arrays(
            [
                self._encode_words(words.dictionary.slice(start, _WORDS_PER_CALL))
                for start in starts
            ]
        )
        for text_offsets in batch_offsets:
            ids = ids_by_word.take(words.indices[text_offsets[0] : text_offsets[-1]])
            token_offsets = ids.offsets.to_numpy()[text_offsets - text_offsets[0]]
            yield Lists(ids.values.to_numpy(), token_offsets.astype(np.int64))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_latin = pc.match_substring_regex(words, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        other_tokens = _encode(self._whole, words.filter(~is_latin).to_pylist())
        latin_words = words.filter(is_latin)
        ids = self._merges.encode_to_numpy("\n".join(latin_words.to_pylist()))
        word_ends = sizes_to_offsets(pc.binary_length(latin_words).to_numpy())
        latin_tokens = Lists(
            ids, np.searchsorted(sizes_to_offsets(self._widths[ids]), word_ends)
        )
        indices = (
            np.where(
                is_latin, np.cumsum(is_latin), len(latin_words) + np.cumsum(~is_latin)
            )
            - 1
        )
        return pa.concat_arrays(
            [latin_tokens.to_arrow(), other_tokens.to_arrow()]
        ).take(indices)


def _split_into_pieces(
    doc_ids: pa.Array, tokens: Lists, capacity: int, eos_token_id: int
) -> Columns:
    ids = np.insert(tokens.values, tokens.offsets[1:], eos_token_id)
    num_full, remainder = np.divmod(tokens.sizes, capacity)
    row = np.repeat(np.arange(len(doc_ids)), num_full + 1)
    piece = concat_ranges(0, num_full + 1)
    length = np.where(piece == 0, remainder[row] + 1, capacity)
    start = remainder[row] + 1 + piece * capacity - length
    return (
        doc_ids.take(row),
        piece,
        start,
        length,
        Lists.of_sizes(ids, length).to_binary(),
    )


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id`` and return ``doc_id, piece, start, length, ids``.

    Only documents longer than ``capacity`` are split. The first piece may be shorter; the rest are
    full. ``start`` is the piece's token offset in the document, and ``ids`` holds its token ids as
    little-endian 32-bit integers. Null or empty text yields only ``eos_token_id``. Rows with a null
    or duplicate ``doc_id`` each get their own pieces, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    ranks = merge_ranks(tokenizer_json)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json, ranks)
        for batch in batches:
            sub_batches = split_batch(batch)
            encoded = encoder.encode_batches(
                [sub_batch["text"] for sub_batch in sub_batches]
            )
            for sub_batch, tokens in zip(sub_batches, encoded, strict=True):
                yield _split_into_pieces(
                    sub_batch["doc_id"], tokens, capacity, eos_token_id
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(
        docs.select(doc_id(), sanitised_text()),
        tokenize_partition,
        schema,
        TOKENIZE_BYTES,
    )
