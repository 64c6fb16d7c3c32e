import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskweave.llm.languages import (
    identify_languages,
    filter_by_language_share,
    train_language_model,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    check_and_select_id_text,
    random_text,
)
from tests.support import assert_same_rows

LABELLED_COLUMNS = "doc_id long, text string, lang string"


def has_letter(text):
    return any(map(str.isalpha, text or ""))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 80, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    rows += [(n, text, "aa") for n, text in EDGE_CASE_ROWS * 3]
    invalid_rows = [
        (None, None, "aa"),
        (1, random_text(rng, 50, "bb"), None),
        (2, "42", "digits"),
    ]
    return train_language_model(documents(spark, rows + invalid_rows, LABELLED_COLUMNS))


def test_identifies_language_of_monolingual_held_out_texts(spark, model):
    rng = random.Random(1)
    cases = [(lang, size) for lang in SYLLABLES for size in (3, 8, 40, 300, 100_000)]
    rows = [
        (n, random_text(rng, size, lang).upper())
        for n, (lang, size) in enumerate(cases)
    ]
    expected = [(n, lang, 1.0, [(lang, 1.0)]) for n, (lang, _) in enumerate(cases)]
    assert model.languages == ("aa", "bb", "cc")
    assert_same_rows(identify_languages(documents(spark, rows), model), expected)


def test_estimates_language_shares_and_ignores_single_foreign_word(spark, model):
    rng = random.Random(2)
    mixes = [{"bb": 140, "aa": 60}, {"cc": 100, "aa": 60, "bb": 40}, {"aa": 200}]
    texts = [
        " ".join(random_text(rng, size, lang) for lang, size in mix.items())
        for mix in mixes
    ]
    texts[2] += " zu"
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        shares = {lang: size / 200 for lang, size in mixes[row.doc_id].items()}
        assert [entry.lang for entry in row.languages] == list(shares)
        assert dict(row.languages) == pytest.approx(shares, abs=0.02)


def brute_force_best_subset(likelihoods):
    def fit_mixture(subset):
        subset_likelihoods = likelihoods[list(subset)]
        shares = np.full(len(subset), 1 / len(subset))
        for _ in range(300):
            shares *= (subset_likelihoods / (shares @ subset_likelihoods)).mean(axis=1)
        penalty = 2 * np.log1p(subset_likelihoods.shape[1]) * len(subset)
        return np.log(shares @ subset_likelihoods).sum() - penalty, dict(
            zip(subset, shares)
        )

    components = range(len(likelihoods))
    subsets = (
        subset for size in components for subset in combinations(components, size + 1)
    )
    return max(map(fit_mixture, subsets), key=lambda fit: fit[0])[1]


def gibberish(rng, num_words):
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(num_words)
    )


def test_selected_languages_match_brute_force_best_subset(model):
    rng = random.Random(4)
    sizes = [0, 0, 1, 2, 5, 20, 90]
    doc_segments = [
        [random_text(rng, rng.choice(sizes), lang) for lang in SYLLABLES]
        for _ in range(60)
    ]
    texts = [
        " ".join([*segments, gibberish(rng, rng.choice(sizes)), "ka"])
        for segments in doc_segments
    ]
    shares, _ = model.proportions(pa.array(texts), 2.0)
    for text, actual in zip(texts, shares.T):
        expected = brute_force_best_subset(
            model.evidence(pa.array([text])).likelihoods.astype(float)
        )
        assert set(np.flatnonzero(actual)) == expected.keys() - {3}
        assert actual == pytest.approx([expected.get(n, 0) for n in range(3)], abs=0.01)


def test_gibberish_and_unseen_scripts_score_low_and_are_filtered_out(spark, model):
    rng = random.Random(5)
    mostly_prose = f"{random_text(rng, 80)} {gibberish(rng, 20)}"
    texts = [
        mostly_prose,
        gibberish(rng, 40),
        "这是一段用中文写的文字。",
        "αυτό είναι ένα κείμενο",
    ]
    input_df = documents(spark, enumerate(texts))
    predictions = identify_languages(input_df, model).orderBy("doc_id").collect()
    assert [row.score for row in predictions] == pytest.approx([0.8, 0, 0, 0], abs=0.02)
    assert all(row.lang_pred in model.languages for row in predictions)
    assert_same_rows(
        check_and_select_id_text(filter_by_language_share(input_df, model), input_df),
        [(0, mostly_prose)],
    )


def test_breaks_ties_by_language_name(spark):
    input_df = documents(
        spark, [(1, "kato nima", "zz"), (2, "kato nima", "yy")], LABELLED_COLUMNS
    )
    predictions_df = identify_languages(input_df, train_language_model(input_df))
    assert_same_rows(predictions_df, [(n, "yy", 1.0, [("yy", 1.0)]) for n in (1, 2)])


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(documents(spark, EDGE_CASE_ROWS), model)
    flags_df = predictions_df.selectExpr("doc_id", "lang_pred = 'und'", "score = 0")
    assert_same_rows(
        flags_df, [(n, *[not has_letter(text)] * 2) for n, text in EDGE_CASE_ROWS]
    )


def test_filter_drops_letterless_and_evenly_mixed_texts(spark, model):
    rng = random.Random(3)
    mixed_text = " ".join(random_text(rng, 50, lang) for lang in SYLLABLES)
    expected = [
        (1, random_text(rng, 50)),
        *(row for row in EDGE_CASE_ROWS if has_letter(row[1])),
    ]
    input_df = documents(
        spark, [(1, mixed_text), (None, mixed_text), expected[0], *EDGE_CASE_ROWS]
    )
    assert_same_rows(
        check_and_select_id_text(filter_by_language_share(input_df, model), input_df),
        expected,
    )


def test_empty_training_set(spark):
    empty_df = documents(spark, [], LABELLED_COLUMNS)
    model = train_language_model(empty_df)
    single_doc_df = documents(spark, [(1, "word")])
    assert identify_languages(empty_df, model).isEmpty()
    assert_same_rows(identify_languages(single_doc_df, model), [(1, "und", 0.0, [])])
    assert filter_by_language_share(single_doc_df, model).count() == 1
