"""Test the prefix trie against a recursive reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import prefix_trie as trie
from riskweave.llm.count_min import MAX_COUNTERS, build_sketch
from riskweave.llm.prefix_trie import number_turns, prefix_trie
from tests.llm.samples import documents
from tests.support import assert_same_rows, make_df

TURN_COLUMNS = "conv_id long, turn long, role string, text string"


def group_sorted_turns(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    nodes = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        branches = defaultdict(list)
        for conv_id in conv_ids:
            if len(conversations[conv_id]) > depth:
                branches[conversations[conv_id][depth]].append(conv_id)
        child_stats = [
            visit(ids, depth + 1, conv_ids[0], turn[1])
            for turn, ids in branches.items()
        ]
        leaf_count = sum(leaves for leaves, _ in child_stats) or 1
        saved_chars = sum(chars for _, chars in child_stats) + (
            len(conv_ids) - 1
        ) * len(text)
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if len(conversations[conv_id]) == depth
        )
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(child_stats),
                leaf_count,
                saved_chars,
                digest,
            )
        )
        return leaf_count, saved_chars

    if conversations:
        visit(sorted(conversations), 0, None, "")
    return nodes


def chats(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user"] * 8 + ["", None]
    texts = ["hi"] * 6 + ["é😀", "", None]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 9 + [0, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(-20, 200)
        for turn in range(rng.randrange(9))
    ]
    rows += [
        (conv_id, turn, "user", "same")
        for conv_id in range(900, 1_020)
        for turn in range(2)
    ]
    for conv_id, length, prefix_length in [
        (300, 60, 60),
        (301, 60, 60),
        (302, 75, 31),
        (303, 40, 0),
    ]:
        rows += [
            (conv_id, n, "user", str(n if n < prefix_length else conv_id))
            for n in range(length)
        ]
    rows += [(conv_id, 0, "user", "long " * 40_000) for conv_id in (400, 401)]
    return [
        *rows,
        *rows[:30],
        (None, 0, "user", "hi"),
        (500, 0, "ab", "c"),
        (501, 0, "a", "bc"),
    ]


@pytest.mark.parametrize(
    "task_rows, max_counters",
    [(trie.TASK_ROWS, MAX_COUNTERS), (7, 4_000)],
    ids=["usual", "tight"],
)
def test_trie_matches_reference(spark, task_rows, max_counters):
    rows = chats(task_rows)
    extra_conv_ids = [(-99,), (77_777,), (77_777,), (300,), (None,)]
    turns_df = documents(spark, rows, TURN_COLUMNS).withColumns(
        {"depth": F.lit(0), "length": F.lit("x")}
    )
    trie_df = prefix_trie(
        turns_df,
        make_df(spark, extra_conv_ids, "conv_id long"),
        task_rows,
        max_counters,
    )
    assert_same_rows(
        trie_df, build_reference_trie(group_sorted_turns(rows) | {-99: [], 77_777: []})
    )
    assert {dtype for _, dtype in trie_df.dtypes[:-1]} == {"bigint"}


@pytest.mark.parametrize(
    "rows", [[], [(5, 0, "user", "hi"), (5, 1, "assistant", "ho")]]
)
def test_empty_table_and_single_conversation(spark, rows):
    assert_same_rows(
        prefix_trie(make_df(spark, rows, TURN_COLUMNS)),
        build_reference_trie(group_sorted_turns(rows)),
    )


def test_turn_numbering_is_consistent_for_long_and_short_conversations(spark):
    rows = chats(0)
    expected = [
        (conv_id, depth, *turn)
        for conv_id, turns in group_sorted_turns(rows).items()
        for depth, turn in enumerate(turns, start=1)
    ]
    assert_same_rows(
        number_turns(make_df(spark, rows, TURN_COLUMNS), task_rows=5), expected
    )


def test_prefilter_prunes_most_unique_prefixes_before_shuffle(spark):
    turns_df = spark.range(20_000).selectExpr(
        "id DIV 10 AS conv_id",
        "id AS turn",
        "'' AS role",
        "string(IF(id % 10 < 2, 0, id)) AS text",
    )
    prefiltered_df = trie._prefilter_paths(turns_df, trie.TASK_ROWS, MAX_COUNTERS)
    assert 4_000 <= prefiltered_df.agg(F.sum(F.size("steps"))).first()[0] < 4_100


@pytest.mark.parametrize(
    "max_counters, least_proven", [(MAX_COUNTERS, 0.98), (400_000, 0.2), (1, 0)]
)
def test_sketch_never_reports_duplicate_key_as_unique(
    spark, max_counters, least_proven
):
    keys = np.random.default_rng(0).integers(-150_000, 150_000, 100_000)
    keys_df = make_df(spark, zip(keys.tolist()), "key long").repartition(3)
    sketch = build_sketch(keys_df, len(keys), max_counters)
    counts = Counter(keys.tolist())
    is_unique = np.array([counts[key] == 1 for key in keys.tolist()])
    reported_unique = sketch.is_single(keys)
    assert (
        not reported_unique[~is_unique].any()
        and reported_unique[is_unique].mean() >= least_proven
    )
