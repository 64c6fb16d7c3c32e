"""End-to-end tests for the built-in queries and the corpus pipeline on directories of Parquet tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskweave.llm import queries
from riskweave.llm.tokenization import default_tokenizer_file
from tests.llm import (
    test_decontamination,
    test_jaccard_join,
    test_repeated_lines,
    test_secret_scan,
    test_vector_search,
)
from tests.llm.samples import documents, random_text, split_words
from tests.support import SimulatedCrash, assert_same_rows, data_dir, make_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, sf_dir, texts, items=()):
    rows = [
        (n, text, "aa" if n % 2 else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    documents(spark, rows, DOCUMENT_COLUMNS).write.parquet(
        f"{sf_dir}/documents.parquet"
    )
    benchmark_df = make_df(spark, enumerate(items), "item_id long, text string")
    benchmark_df.write.parquet(f"{sf_dir}/benchmark.parquet")
    return str(sf_dir)


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def read_input_rows(table_name, *columns):
    table = pq.read_table(
        f"{data_dir('sf0.001')}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def plain_leaks(docs):
    items = read_input_rows("benchmark", "item_id", "text")
    for doc_id, text in docs:
        scores = test_decontamination.containments(text, items).values()
        yield doc_id, bool(scores), len(scores), max(scores, default=0.0)


def plain_pieces(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(sorted(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            yield doc_id, piece, start, end - start, zlib.crc32(
                ids[start:end].tobytes()
            )


def plain_likelihoods(docs):
    counts = Counter(
        t
        for doc_id, text in docs
        if assign_fold(doc_id, 10)
        for t in [*split_words(text), None]
    )
    total = counts.total()
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        yield doc_id, not assign_fold(doc_id, 10), len(token_counts), sum(
            map(bool, token_counts)
        ), total, base_score


@pytest.mark.parametrize(
    "query, plain",
    [
        (queries.benchmark_leaks, plain_leaks),
        (
            queries.texts_without_repeats,
            lambda docs: test_repeated_lines.brute_force_repeated_lines(docs, 3, 5),
        ),
        (
            queries.near_duplicate_classes,
            lambda docs: test_jaccard_join.brute_force_jaccard_join(docs, 3, 0.9),
        ),
        (queries.packed_pieces, plain_pieces),
        (queries.document_likelihoods, plain_likelihoods),
    ],
    ids=["leaks", "lines", "classes", "pieces", "likelihoods"],
)
def test_leading_columns_match_reference(spark, query, plain):
    expected = list(plain(read_input_rows("documents", "doc_id", "text")))
    result_df = query(spark, data_dir("sf0.001"))
    assert_same_rows(result_df.select(result_df.columns[: len(expected[0])]), expected)


def test_nearest_embeddings_match_reference(spark):
    vectors = dict(read_input_rows("embeddings", "vec_id", "embedding"))
    expected = test_vector_search.brute_force_nearest_neighbours(vectors, every=100)
    assert_same_rows(queries.nearest_embeddings(spark, data_dir("sf0.001")), expected)


def test_base_secrets_match_reference(spark, tmp_path):
    key_pattern = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (rf"""(?i)(?:{key_pattern})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    rng, expected = random.Random(2), []
    texts = {
        n: "".join(rng.choices(test_secret_scan.PIECES, k=n % 30)) for n in range(600)
    }
    for doc_id, text in texts.items():
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, min_length)) in enumerate(rules.items())
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        )
        counts = Counter(rule_index for _, rule_index, _ in spans)
        expected.append(
            (
                doc_id,
                *(counts[k] for k in range(3)),
                digest(",".join(s for *_, s in spans)),
            )
        )
    result_df = queries.document_secrets(spark, write_tables(spark, tmp_path, texts))
    assert_same_rows(result_df.drop("spans"), expected)


def test_span_summaries(spark, tmp_path):
    # The credentials and contact details are synthetic.
    texts = {
        1: f"é {'0f' * 12} token=abcdef eyJx.eyJy.z",
        2: "1.2.3.4 a@b.cd Dr Anna Smith",
        3: None,
    }
    sf_dir = write_tables(spark, tmp_path, texts)
    empty_digest = digest("")
    secret_spans = "hex:2:26,assign:27:39"
    pii_spans = "email:8:14,ip:0:7"
    assert_same_rows(
        queries.document_secrets(spark, sf_dir).where("doc_id != 2"),
        [
            (1, 1, 0, 1, digest(secret_spans), f"{secret_spans},jwt:40:51"),
            (3, 0, 0, 0, empty_digest, ""),
        ],
    )
    assert_same_rows(
        queries.document_personal_data(spark, sf_dir).where("doc_id != 1"),
        [
            (2, 1, 1, 0, 0, digest(pii_spans), f"{pii_spans},name:18:28"),
            (3, 0, 0, 0, 0, empty_digest, ""),
        ],
    )


@pytest.mark.parametrize(
    "query, table, guess, truth, accuracy",
    [
        (queries.document_languages, "documents", "lang_pred", "lang", 0.99),
        (queries.document_toxicity, "labels", "predicted", "toxic", 0.93),
    ],
    ids=["languages", "toxicity"],
)
def test_held_out_accuracy_with_corrupted_held_out_labels(
    spark, tmp_path, query, table, guess, truth, accuracy
):
    sf_dir = data_dir("sf0.01")
    for name in ("documents", "labels"):
        rows = pq.read_table(f"{sf_dir}/{name}.parquet").to_pylist()
        for row in rows:
            if name == table and assign_fold(row["doc_id"], 4) == 2:
                # Corrupt held-out labels to detect leakage: a model trained on them would predict them.
                row[truth] = f"not {row[truth]}" if truth == "lang" else 1 - row[truth]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    rows = (
        query(spark, str(tmp_path))
        .join(queries.table(spark, sf_dir, table), "doc_id")
        .collect()
    )
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    assert (
        np.mean([row[guess] == row[truth] for row in rows if row.held_out]) >= accuracy
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    item = random_text(rng, 30)
    passage = random_text(rng, 60)
    original = random_text(rng, 200)
    clean_docs = {n: random_text(rng, 40) for n in range(20)} | {
        20: passage,
        21: original,
        22: "kato nima",
    }
    dirty_docs = {
        22: f"kato nima\n{passage}",
        30: "12 345",
        31: None,
        32: original,
        33: f"{original} ka",
        34: f"{random_text(rng, 500)} {item}",
        36: "这是一段用中文写的文字",
        38: "xqzvw jhgfd plmbv wsxcq",
    }
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, clean_docs | dirty_docs, [item])
    )

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = []
    for doc_id, text in clean_docs.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, len(ids), zlib.crc32(ids.tobytes())))
    assert_same_rows(packed_df.select("doc_id", "length", "ids_crc32"), expected)


def test_pipeline_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {})).isEmpty()


def test_pipeline_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def make_drop_stage(index):
        def stage(spark, docs, sf_dir):
            calls.append(index)
            if calls == [0, 1]:
                raise SimulatedCrash
            return docs.where(f"doc_id != {index}")

        return f"stage_{index}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(index) for index in range(3)]
    )
    input_dir = write_tables(spark, tmp_path, dict.fromkeys(range(4), "text"))
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out").select("doc_id"),
        [(3,)],
    )
    assert calls == [0, 1, 1, 2]
