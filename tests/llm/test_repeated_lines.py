import random
import string
from itertools import product

import pytest
from pyspark.sql import functions as F

from riskweave.llm import repeated_lines
from riskweave.llm.repeated_lines import deduplicate_lines, remove_repeated_runs
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    check_and_select_id_text,
    random_text,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_repeated_lines(docs, min_lines, min_words):
    """Deduplicate runs of lines by comparing every run, of any length, with all earlier runs."""
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in docs if None not in row}):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        removed_indices = set()
        for start in range(len(nonblank_indices)):
            for end in range(start, len(nonblank_indices)):
                run = tuple(
                    lines[i].strip(string.whitespace)
                    for i in nonblank_indices[start : end + 1]
                )
                meets_threshold = (
                    len(run) >= min_lines
                    or len(split_words(" ".join(run))) >= min_words
                )
                if meets_threshold and run in seen:
                    removed_indices.update(
                        range(
                            nonblank_indices[start],
                            [*nonblank_indices, len(lines)][end + 1],
                        )
                    )
                seen.add(run)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results[doc_id, text] = "\n".join(remaining_lines), len(removed_indices)
    return [(doc_id, *results.get((doc_id, text), (text, 0))) for doc_id, text in docs]


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 9), (1, 50)])
def test_removal_matches_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    pool = [random_text(rng, size) for size in (1, 2, 2, 4, 30, 60)]
    pool += ["", " ", f" {pool[0]}\r", "é"]
    docs = [
        (n, "\n".join(rng.choices(pool, k=rng.randrange(25)))) for n in range(60)
    ] + EDGE_CASE_ROWS
    result_df = remove_repeated_runs(documents(spark, docs[::-1]), min_lines, min_words)
    assert_same_rows(result_df, brute_force_repeated_lines(docs, min_lines, min_words))


@pytest.mark.parametrize("min_lines", [2, 4, 6])
def test_detects_duplicate_run_whose_lines_first_occur_in_other_runs(spark, min_lines):
    texts = ["\n".join(lines) for lines in product(["yes", "no"], repeat=min_lines)]
    docs = list(enumerate(texts + texts[::-1]))
    result_df = remove_repeated_runs(documents(spark, docs), min_lines, 50)
    first_occurrences = [(doc_id, text, 0) for doc_id, text in docs[: len(texts)]]
    assert_same_rows(
        result_df,
        first_occurrences
        + [(doc_id, "", min_lines) for doc_id, _ in docs[len(texts) :]],
    )


def test_frequent_line_avoids_pairwise_matching(spark, monkeypatch):
    original_matches = repeated_lines._matches
    match_counts = []

    def spy_matches(seeds_df):
        matches_df = original_matches(seeds_df)
        match_counts.append(matches_df.count())
        return matches_df

    monkeypatch.setattr(repeated_lines, "_matches", spy_matches)
    docs = [(n, f"from {n % 40}\nsent from my phone\nto {n % 25}") for n in range(3000)]
    assert_same_rows(
        remove_repeated_runs(documents(spark, docs), 3, 50),
        brute_force_repeated_lines(docs, 3, 50),
    )
    assert 0 < sum(match_counts) <= 3 * len(docs)


def test_defaults_deduplicate_sentences_but_keep_short_headings(spark):
    notice = "This site uses cookies to work."
    docs = [(n, f"Contents\npage {n}\n{notice}\nend {n}") for n in range(50)]
    expected = [
        (*docs[0], 0),
        *((n, f"Contents\npage {n}\nend {n}", 1) for n in range(1, 50)),
    ]
    assert_same_rows(remove_repeated_runs(documents(spark, docs)), expected)


def test_deduplicate_lines_drops_emptied_rows_and_updates_n_chars(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    docs = [
        (1, long_text),
        (2, f"new\n{long_text}\nend"),
        (3, "again\n" * 20_000),
        (None, long_text),
    ]
    duplicates = [(n, "line 1\nline 2\nline 3") for n in range(10, 300)]
    input_df = documents(spark, docs + duplicates + EDGE_CASE_ROWS).withColumn(
        "n_chars", F.length("text")
    )
    deduped_df = deduplicate_lines(input_df).where("n_chars <=> length(text)")
    expected = [
        (1, long_text),
        (2, "new\nend"),
        (3, "again"),
        (None, long_text),
        *EDGE_CASE_ROWS,
    ]
    assert_same_rows(check_and_select_id_text(deduped_df, input_df), expected)


def test_empty_table(spark):
    assert remove_repeated_runs(documents(spark, [])).isEmpty()
