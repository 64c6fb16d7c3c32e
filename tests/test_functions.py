import ast
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.functions import contacts, sentences, text, times, vectors
from tests.support import NEW_YEAR, make_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn("value")).collect()]


def assert_maps(spark, column_fn, expected: dict, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_event_epoch_parses_first_ten_digits(spark):
    valid = ["1704067200", "1704067200123", "1704067200.5", "1704067200 x"]
    invalid = [
        "170406720",
        "170406720.5",
        "abcdefghij",
        "+170406720",
        " 1704067200",
        "",
        None,
    ]
    assert_maps(
        spark,
        times.event_epoch,
        dict.fromkeys(valid, NEW_YEAR) | dict.fromkeys(invalid),
    )


def test_parse_cutoff_accepts_only_two_formats(spark):
    invalid = [
        "2023-02-29",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-1-1",
        "2024-01-01\n",
    ]
    valid = ["2024-02-29", "2024-01-01 23:59:59"]
    expected = dict.fromkeys([*invalid, "2024-01-01T00:00:00", None])
    expected |= {value: datetime.fromisoformat(value) for value in valid}
    assert_maps(spark, times.parse_cutoff, expected)


def test_epoch_conversions_ignore_session_dst_gap(spark):
    gap_time = datetime(2023, 3, 12, 2, 30)
    epoch = 1_678_588_200
    assert_maps(spark, times.to_epoch, {gap_time: epoch}, "timestamp_ntz")
    assert_maps(spark, times.from_epoch, {epoch: gap_time}, "long")


def test_to_local_epoch_applies_dst_offset(spark):
    july = NEW_YEAR + 190 * times.SECONDS_PER_DAY
    expected = {NEW_YEAR: NEW_YEAR + 3600, july: july + 7200}
    assert_maps(
        spark, lambda c: times.to_local_epoch(c, "Europe/Berlin"), expected, "long"
    )


def test_contact_numbers_returns_distinct_digit_only_entries(spark):
    expected = {
        """['111', u'222', "222", 333, '', '+86', '4 ', '１２', -5]""": [
            "111",
            "222",
            "333",
        ],
        "[ '007' ,\n0 ]": ["007", "0"],
        """['a, 12', "it's '34'", 'x\\'56']""": [],
        "[]": [],
    }
    assert_maps(spark, contacts.contact_numbers, expected)
    assert all(evaluate(spark, contacts.is_readable, expected))


def test_malformed_contact_lists_yield_no_numbers(spark):
    # Synthetic inputs: deliberately malformed contact lists and a code snippet.
    malformed = [
        "('1',)",
        "['1',]",
        "['1'",
        "[01]",
        "None",
        "['1'] ",
        "[u1]",
        "[1 2]",
        "[exit(1)]",
    ]
    assert not any(evaluate(spark, contacts.is_readable, malformed))
    assert evaluate(spark, contacts.contact_numbers, [*malformed, None]) == [[]] * (
        len(malformed) + 1
    )


def test_long_contact_lists_are_parsed_without_truncation(spark):
    numbers = [str(n) for n in range(50_000)]
    literals = [repr(numbers), repr(numbers)[:-1], repr(["\\" * 50_000, "1"])]
    assert evaluate(spark, contacts.contact_numbers, literals) == [numbers, [], ["1"]]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text("019 ,'\"\\[]u无") | st.integers(-9, 99)), min_size=15)
)
def test_contact_numbers_match_literal_eval(spark, contact_lists):
    literals = [repr(entries) for entries in contact_lists]
    parsed_lists = [map(str, ast.literal_eval(literal)) for literal in literals]
    expected = [
        list(dict.fromkeys(filter(str.isdigit, entries))) for entries in parsed_lists
    ]
    assert evaluate(spark, contacts.contact_numbers, literals) == expected


def test_parses_tokens_id_and_date_from_sentence(spark):
    sentence = "a a NULL null ; \n  x\ty ID1 2024-01-01,b c"
    tokens = {
        sentence: ["a", "a", "NULL", "x\ty"],
        "a b c ": ["a", "b"],
        "a": [],
        None: None,
    }
    assert_maps(spark, sentences.feature_tokens, tokens)
    ids = {sentence: "ID1", "a": None, "a  b": None, "a ": "a"}
    assert_maps(spark, sentences.applicant_id, ids)
    dates = {
        sentence: date(2024, 1, 1),
        "2024-01-02": date(2024, 1, 2),
        "a 2024-01-01\n": None,
    }
    assert_maps(spark, sentences.document_date, dates)


def test_related_tokens_share_parts(spark):
    tokens = ["mon3_Loan_3", "mon3_Loan_4", "night_Loan_3", "web_1", "android", "_"]
    base, *others = map(set, evaluate(spark, sentences.token_parts, tokens))
    assert {len(parts) for parts in others} == {len(base)}
    assert [len(base & parts) for parts in others] == [6, 3, 0, 0, 0]


def test_finite_number_parses_only_finite_decimals(spark):
    valid = {" 1.5": 1.5, "-.5e1": -5.0, "+2.": 2.0}
    invalid = ["", "nan", "Infinity", "1e999", "1d", "0x1p3", "1_0", "１"]
    assert_maps(spark, text.finite_number, valid | dict.fromkeys(invalid))


def test_text_helpers_preserve_non_ascii_characters(spark):
    assert_maps(spark, text.strip_space, {"\t\x0b a b\u3000\r\n": "a b\u3000"})
    assert_maps(spark, text.ascii_lower, {"ÄBC": "Äbc"})


def test_is_embedding_requires_sixteen_finite_values(spark):
    invalid = [[0.0] * 15 + [last] for last in (None, float("nan"), float("-inf"))]
    arrays = [[0.0] * 16, [0.0], None, *invalid]
    actual = evaluate(spark, vectors.is_embedding, arrays, "array<double>")
    assert actual == [True] + [False] * 5
