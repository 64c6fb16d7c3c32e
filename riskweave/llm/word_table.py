"""Byte-level BPE encoding and decoding, implemented as joins against lookup tables.

A byte-level BPE tokenizer never merges across words, so the texts are split into words, each
distinct word is encoded once, and its token ids are joined back to every occurrence. A bounded
number of the most frequent words are broadcast, which also removes the hot keys from the shuffle
join for the remaining words. Lookups in broadcast tables are vectorised over whole columns: one
Spark row per word or id would cost several times as much as the rest of the job.
"""

import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskweave.llm.arrays import Lists, sizes_to_offsets
from riskweave.llm.corpus import (
    Columns,
    doc_id,
    map_batches,
    map_partitions,
    version,
    sanitised_text,
)
from riskweave.llm.tokenization import default_tokenizer_file
from riskweave.operators.skew import split_join
from riskweave.session import setting
from riskweave.sources.scratch import drop_materialized, materialize

COMMON_WORDS = 1 << 20
COMMON_WORD_BYTES = 32

_SPLIT_BYTES = 1 << 22
_ENCODE_BYTES = 1 << 16
_DECODE_IDS = 1 << 19
_CODEC = "zstd"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_CHAR_CLASSES = _LETTER, _NUMBER, _SIGN, _APOSTROPHE, _SPACE, _UNKNOWN = range(6)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] == "Z" or character in "\t\n\v\f\r\x85":
        return _SPACE
    if category == "Cn":
        return _UNKNOWN
    return (
        _APOSTROPHE
        if character == "'"
        else {"L": _LETTER, "N": _NUMBER}.get(category[0], _SIGN)
    )


def _is_word_boundary(before: int, after: int) -> bool:
    """Return whether two adjacent character classes form a word boundary in every context.

    Whitespace attaches to the next word, and an apostrophe to the next letter, as in ``'s``. A
    character missing from Python's Unicode database may belong to any class in the tokenizer.
    """
    if _SPACE in (before, after):
        return before != _SPACE
    pair = {before, after}
    may_merge = _UNKNOWN in pair or pair == {_SIGN, _APOSTROPHE}
    return (
        before != after and not may_merge and (before, after) != (_APOSTROPHE, _LETTER)
    )


_ASCII_CHAR_CLASSES = bytes(_classify_char(chr(byte)) for byte in range(128)).ljust(
    256, b"\0"
)
_WORD_BOUNDARY_LOOKUP = bytes(
    _is_word_boundary(before, after)
    for before in _CHAR_CLASSES
    for after in _CHAR_CLASSES
).ljust(256, b"\0")


def split_words(texts: pa.Array, added_tokens: Sequence[str]) -> pa.ListArray:
    """Split each text into words that encode to the same ids in isolation as in context.

    Words are runs of letters, digits or symbols. The ``added_tokens`` are never split.
    """
    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    byte_values = np.frombuffer(data, np.uint8)
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(byte_values >= 0x80)
    code_points = np.frombuffer(
        byte_values[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    dict_encoded = pa.array(code_points).dictionary_encode()
    class_lookup = np.fromiter(
        map(_classify_char, map(chr, dict_encoded.dictionary.to_pylist())), np.uint8
    )
    classes[non_ascii] = class_lookup[dict_encoded.indices.to_numpy()][
        np.cumsum(byte_values[non_ascii] >= 0xC0) - 1
    ]
    for token in map(str.encode, added_tokens):
        pos = -1
        while (pos := data.find(token, pos + 1)) >= 0:
            classes[pos : pos + len(token)] = _UNKNOWN

    class_pairs = classes[:-1] * len(_CHAR_CLASSES) + classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary[1:-1] = np.frombuffer(
        class_pairs.tobytes().translate(_WORD_BOUNDARY_LOOKUP), bool
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return Lists(
        words, np.searchsorted(word_offsets, text_offsets.astype(np.int32))
    ).to_arrow()


@dataclass(frozen=True)
class BytePairs:
    """A byte-level BPE tokenizer's JSON ``definition``, ``tokens`` by id, and ``added`` tokens."""

    definition: str
    tokens: dict[int, str]
    added: tuple[str, ...]

    @classmethod
    def load(cls, tokenizer_file: str | None = None) -> "BytePairs":
        """Load a ``tokenizers`` file. Raise ``ValueError`` if it can't be applied word by word."""
        definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
            encoding="utf-8"
        )
        tokenizer = Tokenizer.from_str(definition)
        config = json.loads(tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        step_types = [
            (config[step] or {}).get("type")
            for step in ("normalizer", "model", "decoder")
        ]
        if (
            [*step_types, pre_tokenizer.get("type")]
            != [None, "BPE", "ByteLevel", "ByteLevel"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer["use_regex"]
            or config["model"]["dropout"]
            or any(
                token["rstrip"] or any(map(str.isspace, token["content"]))
                for token in added_tokens
            )
        ):
            raise ValueError(
                "only plain byte-level BPE gives a word the same ids in every text"
            )
        tokens = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
        return cls(
            definition, tokens, tuple(token["content"] for token in added_tokens)
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian integer dtype that fits every token id."""
        return np.min_scalar_type(max(self.tokens)).newbyteorder("<")

    def piece_table(self) -> pa.Table:
        """Return an ``id, piece`` table that maps every token id in the vocabulary to its bytes."""
        # Printable bytes map to themselves; the others map, in order, to the rest of the alphabet.
        alphabet = sorted(ByteLevel.alphabet())
        char_to_byte = dict(
            zip(alphabet, sorted(range(256), key=lambda n: chr(n) not in alphabet))
        )
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in self.tokens.values()
        ]
        return pa.table(
            {"id": pa.array(self.tokens.keys(), pa.int32()), "piece": pieces}
        )


def build_word_table(docs: DataFrame, bpe: BytePairs) -> DataFrame:
    """Return each distinct ``word``, its count ``n``, and its ``ids`` packed as ``bpe.id_type``."""
    definition = bpe.definition
    added_tokens = bpe.added
    id_type = bpe.id_type

    def count_words(batch: pa.RecordBatch) -> Columns:
        return split_words(batch["text"], added_tokens).values.value_counts().flatten()

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the cache: words are distinct, and each task's cache would leak in a reused worker.
        tokenizer.model._resize_cache(0)
        for batch in batches:
            encodings = tokenizer.encode_batch_fast(
                batch["word"].to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [enc.ids for enc in encodings], pa.list_(pa.from_numpy_dtype(id_type))
            )
            yield batch["word"], batch["n"], Lists.from_arrow(ids).to_binary()

    texts = docs.select(sanitised_text())
    partial_counts = map_batches(
        texts, count_words, "word string, n long", _SPLIT_BYTES
    )
    counts = (
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")).select("n", "word")
    )
    return map_partitions(
        counts, encode_words, "word string, n long, ids binary", _ENCODE_BYTES
    )


def _is_common(word_table: DataFrame, limit: int) -> Column:
    """Return a predicate that matches at most ``limit`` of the most frequent short words.

    Words are bucketed by log frequency, and each bucket is included in full or not at all.
    """
    freq_bucket = F.floor(8 * F.log2("n"))
    is_short = F.octet_length("word") <= COMMON_WORD_BYTES
    for bucket, word_count in sorted(
        word_table.where(is_short).groupBy(freq_bucket).count().collect(), reverse=True
    ):
        limit -= word_count
        if limit < 0:
            return is_short & (freq_bucket > bucket)
    return is_short


def _lookup_indices(items: pa.Array, keys: pa.ChunkedArray) -> pa.Array:
    """Return each item's index in the distinct ``keys``, or null. Hashes the smaller side."""
    if len(keys) < len(items) // 4:
        return pc.index_in(items, keys)
    dict_encoded = items.dictionary_encode()
    dict_indices = pc.index_in(keys, dict_encoded.dictionary)
    key_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
    key_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
        dict_indices.is_valid()
    )
    return pa.array(key_indices, mask=key_indices < 0).take(dict_encoded.indices)


def _lookup_and_concat(
    lists: pa.ListArray, table: pa.Table, fallback: pa.Array | bytes
) -> pa.Array:
    """Look up each list's items in a key-to-bytes table and concatenate the results per list.

    ``fallback`` supplies the values for items missing from the table, in positional order.
    """
    keys, values = table.columns
    parts = values.take(_lookup_indices(lists.flatten(), keys)).combine_chunks()
    if parts.null_count:
        parts = pc.replace_with_mask(parts, parts.is_null(), fallback)
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return pc.binary_join(Lists.of_sizes(parts, sizes).to_arrow(), b"")


def _lookup_rare_word_ids(
    texts: DataFrame,
    added_tokens: Sequence[str],
    common_words: pa.ChunkedArray,
    rare_table: DataFrame,
) -> DataFrame:
    """Return ``doc_id, version, rare``: the ids of each text's rare words, ordered by position."""

    def find_rare_words(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], added_tokens)
        offsets = words.offsets.to_numpy()
        rare_indices = np.flatnonzero(
            _lookup_indices(words.values, common_words).is_null()
        )
        row_indices = np.searchsorted(offsets, rare_indices, "right") - 1
        keys = batch.select(["doc_id", "version"]).take(row_indices)
        return (
            *keys.columns,
            rare_indices - offsets[row_indices],
            words.values.take(rare_indices),
        )

    schema = "doc_id long, version long, position int, word string"
    return (
        split_join(
            map_batches(texts, find_rare_words, schema, _SPLIT_BYTES),
            rare_table,
            ["word"],
        )
        .groupBy("doc_id", "version")
        .agg(F.expr("sort_array(collect_set((position, ids))).ids AS rare"))
    )


def _split_batch(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch wherever the running total of row ``sizes`` reaches a multiple of ``limit``."""
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // limit
    boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    return (batch[start:end] for start, end in pairwise(boundaries))


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress texts ahead of a shuffle, recording their uncompressed ``size``.

    This shrinks them to under half their size; the shuffle's own codec saves much less.
    """

    def compress(batch: pa.RecordBatch) -> Columns:
        codec = pa.Codec(_CODEC)
        raw = batch["text"].cast(pa.binary())
        compressed = [codec.compress(text, asbytes=True) for text in raw.to_pylist()]
        return batch["doc_id"], batch["version"], pc.binary_length(raw), compressed

    return map_batches(
        texts, compress, "doc_id long, version long, size int, compressed binary"
    )


def _decompress_texts(batch: pa.RecordBatch) -> pa.Array:
    codec = pa.Codec(_CODEC)
    rows = zip(batch["compressed"].to_pylist(), batch["size"].to_pylist())
    return pa.array([codec.decompress(*row, asbytes=True) for row in rows], pa.binary())


def encode(
    docs: DataFrame, bpe: BytePairs, max_common_words: int = COMMON_WORDS
) -> DataFrame:
    """Tokenize each row's full text into ``doc_id, ids, packed``, without adding special tokens.

    ``packed`` holds the ids as little-endian 32-bit integers. Added tokens that appear in the text
    are encoded as such. Up to ``max_common_words`` words of at most ``COMMON_WORD_BYTES`` are
    broadcast; this limit doesn't affect the result.

    A null or empty text has no ids, and invalid UTF-8 is treated as replacement characters. Each
    text produces one row regardless of length. Rows with a null or duplicate ``doc_id`` are
    encoded normally, other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(doc_id(), version(), sanitised_text())
    added_tokens, id_type = bpe.added, bpe.id_type

    # Each step is materialized, so Spark can delete its shuffle files before the next one runs.
    with setting(docs.sparkSession, _SHUFFLE_CLEANUP, "true"):
        word_table = materialize(build_word_table(docs, bpe))
        is_common = _is_common(word_table, max_common_words)
        common_table = word_table.where(is_common).drop("n").toArrow().combine_chunks()
        rare_table = word_table.where(~is_common).drop("n")
        rare_ids = materialize(
            _lookup_rare_word_ids(texts, added_tokens, common_table["word"], rare_table)
        )
    drop_materialized(word_table)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chain.from_iterable(
            _split_batch(batch, batch["size"], _SPLIT_BYTES) for batch in batches
        ):
            id_bytes = _lookup_and_concat(
                split_words(_decompress_texts(chunk), added_tokens),
                common_table,
                chunk["rare"].flatten(),
            )
            narrow_ids = Lists.from_binary(id_bytes, id_type)
            ids = Lists(narrow_ids.values.astype("<i4"), narrow_ids.offsets)
            yield chunk["doc_id"], ids.to_arrow(), ids.to_binary()

    # Don't broadcast the rare ids: they grow with the corpus and are far larger in memory than on disk.
    joined = split_join(
        _compress_texts(texts),
        rare_ids.hint("shuffle_hash"),
        ["doc_id", "version"],
        "left",
    )
    joined = joined.select("doc_id", "rare", "size", "compressed")
    schema = "doc_id long, ids array<int>, packed binary"
    return map_partitions(joined, encode_batches, schema, _SPLIT_BYTES)


def decode(
    encoded: DataFrame, bpe: BytePairs, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, passing through ``keep_cols`` (at least one).

    Added tokens are included in the text. Null and unknown ids are skipped, and a null or empty
    list gives an empty string. Invalid UTF-8, such as from a list truncated mid-character, becomes
    replacement characters. Duplicate rows are preserved, other columns are dropped, and empty
    input gives empty output.
    """
    pieces = bpe.piece_table()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, batch["ids"].value_lengths(), _DECODE_IDS):
                yield chunk.set_column(
                    1, "text", _lookup_and_concat(chunk["ids"], pieces, b"")
                )
        pa.default_memory_pool().release_unused()

    inputs = encoded.select(F.struct(*keep_cols).alias("row"), "ids")
    decoded = inputs.mapInArrow(
        decode_batches, inputs.selectExpr("row", "X'' AS text").schema
    )
    return decoded.select(
        "row.*", F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )
