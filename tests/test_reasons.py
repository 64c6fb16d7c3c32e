import math

import pytest

from riskweave.operators import dictionaries
from riskweave.operators.reasons import (
    EXTENDED_TEMPLATES,
    Explainer,
    ReasonTemplates,
    decode,
)
from riskweave.operators.scoring import TokenModel, find_invalid_vectors
from riskweave.operators.tokens import rank_tokens, term_frequencies, token_weights
from tests.support import assert_same_rows, make_df

FILES = {
    "event.csv": ["Click", "view", " Purchase\t", "signup", "Click"],
    "event_map.csv": [
        "click,点击",
        "purchase,购买",
        "signup,注册",
        "error,错误",
        "View,浏览",
    ],
    "timewindow.csv": ["night,夜里", "night,夜间"],
    "partner_map.csv": ["lend00,甲平台", "cash59,"],
}
NORM_LINES = ["a,1", "b,2,3", " c, 4 ", "", "a,5", "d,", '"e,f",6', "a,nan"]

STANDARD_REASONS = {
    "idcnt_2": "ID关联账号数",
    "android": "ID关联账号数",
    "mobid_1": "ID关联账号数",
    "mobcnt_1": "手机号关联账号数",
    "web_1": "",
    "click": "",
    "mon0_click_2": "当月点击次数",
    "mon3_view_1": "最近3个月其他次数",
    "mon3_error_1": "最近3个月error次数",
    "monday_click_1": "最近day个月点击次数",
    "mon3_click_0": "",
    "night_signup_0": "夜间时间注册次数",
    "dawn_signup_1": "",
    "11100_Purchase_2": "用户历史购买总数",
    "11100_error_2": "",
    "a_b_c_d": "",
    "mon3_lend00_click_0": "",
}
EXTENDED_REASONS = {
    "tlen_click_3": "首次点击距今时长",
    "lend00_click_1": "在甲平台的点击次数",
    "cash59_click_1": "在cash59的点击次数",
    "pay06_click_1": "在pay06的点击次数",
    "mon0_lend00_click_1": "当月在甲平台的点击次数",
    "mon3_lend00_click_1": "最近3个月在甲平台的点击次数",
}


@pytest.fixture
def dictionary_lines(spark):
    lines = [(name, line) for name, content in FILES.items() for line in content]
    return make_df(
        spark, [(n, *line) for n, line in enumerate(lines)], "dictionary_lines"
    )


def documents(spark, *sentences):
    return make_df(spark, enumerate(sentences), "token_documents")


def norms(spark, norm_by_token: dict):
    return make_df(spark, norm_by_token.items(), "token string, norm double")


def decode_token_reasons(spark, tokens, *decode_args):
    return dict(
        decode(
            make_df(spark, [(t,) for t in tokens], "token string"), *decode_args
        ).collect()
    )


def test_token_norms_keeps_last_valid_line_per_token(spark):
    lines = make_df(spark, reversed(list(enumerate(NORM_LINES, 1))), "norm_lines")
    assert_same_rows(dictionaries.token_norms(lines), [("a", 5.0), ("c", 4.0)])
    assert_same_rows(dictionaries.bad_norm_lines(lines), [(6, "d,"), (8, "a,nan")])
    with pytest.raises(dictionaries.BadNormLineError, match="line 6"):
        dictionaries.token_norms(lines, strict=True)


def test_only_listed_events_get_labels(dictionary_lines):
    assert dict(dictionaries.event_labels(dictionary_lines).collect()) == {
        "Click": "点击",
        "click": "点击",
        "Purchase": "购买",
        "purchase": "购买",
        "signup": "注册",
        "view": "其他",
    }


def test_standard_reasons(spark, dictionary_lines):
    expected = STANDARD_REASONS | dict.fromkeys(EXTENDED_REASONS, "")
    assert decode_token_reasons(spark, expected, dictionary_lines) == expected


def test_extended_templates_only_add_reasons(spark, dictionary_lines):
    expected = STANDARD_REASONS | EXTENDED_REASONS
    assert (
        decode_token_reasons(spark, expected, dictionary_lines, EXTENDED_TEMPLATES)
        == expected
    )


def test_templates_can_be_overridden(spark, dictionary_lines):
    templates = ReasonTemplates(recent_months="{event} in {months} months")
    expected = {"mon3_x_1": "x in 3 months"}
    assert (
        decode_token_reasons(spark, expected, dictionary_lines, templates) == expected
    )


def test_ranking_by_norm_and_by_weight(spark):
    weights = token_weights(
        term_frequencies(documents(spark, "a a a a b c null ;  ID1 2024-01-01,x y")),
        norms(spark, {"a": 0.5, "b": 0.75}),
    )
    expected = [("a", 4, 0.5, 1.0, 2), ("b", 1, 0.75, 0.75, 1), ("c", 1, 0.0, 0.0, 3)]
    assert_same_rows(rank_tokens(weights).drop("doc_id"), expected)
    by_weight = rank_tokens(weights, "weight").select("token", "rank")
    assert_same_rows(by_weight, [("a", 1), ("b", 2), ("c", 3)])


def test_explainer_fills_four_reason_slots_from_top_twenty_tokens(
    spark, dictionary_lines
):
    fillers = [f"filler{n}" for n in range(20)]
    norm_by_token = {
        "web_1": 4.0,
        "idcnt_1": 3.0,
        "idcnt_2": 2.0,
        **dict.fromkeys(fillers, 9.0),
    }
    docs_df = documents(
        spark,
        "mon0_click_2 idcnt_2 idcnt_1 web_1 ID date",
        " ".join([*fillers, "idcnt_1 ID date"]),
        " ".join([*fillers[1:], "idcnt_1 ID date"]),
        None,
    )
    result_df = Explainer(norms(spark, norm_by_token), dictionary_lines).explain(
        docs_df
    )
    assert_same_rows(
        result_df,
        enumerate(["ID关联账号数|当月点击次数||", "|||", "ID关联账号数|||", "|||"]),
    )


def axis(scale: float) -> list[float]:
    return [scale] + [0.0] * 15


def test_scoring_skips_invalid_vectors_and_handles_large_logits(spark):
    embeddings = {"a": axis(1), "b": axis(-2), "huge": axis(1e6)}
    embeddings |= {"nan": axis(math.nan), "cut": [1.0]}
    vectors = make_df(spark, embeddings.items(), "token_vectors")
    weights = make_df(spark, [("good", axis(-1)), ("bad", axis(2))], "class_weights")
    docs_df = documents(
        spark, "a a a b nan cut new ID date", "huge ID date", "new ID date", None
    )
    expected = [
        (0, 1 / (1 + math.exp(-0.75)), 4),
        (1, 1.0, 1),
        (2, 0.5, 0),
        (3, 0.5, 0),
    ]
    assert_same_rows(TokenModel.load(vectors, weights).risk(docs_df), expected)
    assert {row.token for row in find_invalid_vectors(vectors).collect()} == {
        "nan",
        "cut",
    }


@pytest.mark.parametrize(
    "layer", [[], [("bad", [1.0])], [("bad", axis(1)), ("bad", axis(2))]]
)
def test_load_rejects_invalid_output_layer(spark, layer):
    with pytest.raises(ValueError, match="class_weights"):
        TokenModel.load(
            make_df(spark, [], "token_vectors"), make_df(spark, layer, "class_weights")
        )
