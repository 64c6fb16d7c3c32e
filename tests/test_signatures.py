import random

import pytest

from riskweave.operators.neighbourhoods import (
    ListTooLargeError,
    edge_fingerprints,
    list_sizes,
    roll_up,
    merge_list_parts,
)
from riskweave.operators.signatures import (
    IDENTIFIERS,
    SignatureRules,
    with_fingerprint,
    with_signature,
    witnesses,
)
from tests.support import (
    DAY,
    NEW_YEAR,
    assert_same_rows,
    event,
    make_df,
    id_events,
    epoch_to_datetime,
    physical_plan,
)

CUTOFF_COLUMNS = "id string, cutoff timestamp_ntz"


def signatures_at(spark, at, rules=SignatureRules(), **histories):
    cutoffs = make_df(
        spark, [(key, epoch_to_datetime(at)) for key in histories], CUTOFF_COLUMNS
    )
    signatures = with_signature(cutoffs, "id", id_events(spark, **histories), rules)
    return {row.id: row.signature for row in signatures.collect()}


def test_fingerprint_counts_only_debounced_events_before_cutoff(spark):
    history = [
        event(
            NEW_YEAR - 80_000,
            idnumber="A",
            accountmobile="111",
            deviceid="D1",
            accountemail="",
        ),
        event(
            NEW_YEAR - 79_000,
            idnumber="A",
            accountmobile="111",
            deviceid="D2",
            accountemail="a",
        ),
        event(NEW_YEAR - 78_000, idnumber="A", accountmobile="222", deviceid="D1"),
        event(NEW_YEAR, idnumber="A", accountmobile="333", deviceid="D3"),
    ]
    day = epoch_to_datetime(NEW_YEAR)
    cutoffs = make_df(
        spark,
        [("A", day), ("A", day), ("A", None), ("B", day), (None, day)],
        CUTOFF_COLUMNS,
    )
    signatures = with_signature(cutoffs, "id", id_events(spark, A=history))
    hashes = with_fingerprint(signatures, "id").select("id_hash")
    assert_same_rows(hashes, [("A_2024-01-01 00:00:00_21100",)] * 2 + [("null",)] * 3)


def test_window_bounds(spark):
    noon = NEW_YEAR + DAY // 2
    signatures = signatures_at(
        spark,
        noon,
        at_cutoff=[event(noon)],
        just_before=[event(noon - 1)],
        oldest=[event(noon - 721 * DAY + 1, qqnumber="q")],
        too_old=[event(noon - 721 * DAY)],
        debounced_from_outside=[event(noon - 721 * DAY), event(noon - 721 * DAY + 1)],
    )
    assert {key: signature for key, signature in signatures.items() if signature} == {
        "just_before": "00000",
        "oldest": "00001",
    }


def test_cutoff_respects_fractional_seconds(spark):
    histories = {"new": [event(NEW_YEAR)], "old": [event(NEW_YEAR - 721 * DAY + 1)]}
    assert signatures_at(spark, NEW_YEAR + 0.5, **histories) == {
        "new": "00000",
        "old": "00000",
    }


def test_cutoff_in_local_time(spark):
    midnight = NEW_YEAR - 8 * 3_600
    rules = SignatureRules(zone="Asia/Shanghai")
    histories = {"before": [event(midnight - 1)], "after": [event(midnight)]}
    signatures = signatures_at(spark, NEW_YEAR, rules, **histories)
    assert signatures == {"before": "00000", "after": None}


def test_signatures_match_brute_force_on_dense_history(spark):
    rng = random.Random(0)
    cardinalities = dict(zip(IDENTIFIERS, (3, 9, 12, 30, 10_000)))
    history = [
        event(
            NEW_YEAR + int(rng.triangular(0, 60, 20) * 4) * DAY // 4,
            partnercode=str(n),
            **{
                k: str(rng.randrange(size))
                for k, size in cardinalities.items()
                if rng.random() < 0.3
            },
        )
        for n in range(900)
    ]
    rules = SignatureRules(lookback_days=4)
    cutoff_epochs = [
        NEW_YEAR + n * DAY // 4 + offset for n in range(280) for offset in (-1, 0, 1)
    ]
    expected = []
    for cutoff in cutoff_epochs:
        window_events = [
            e for e in history if 0 < cutoff - int(e["eventoccurtime"]) < 5 * DAY
        ]
        counts = (
            len({e[field] for e in window_events if field in e})
            for field in IDENTIFIERS
        )
        signature = "".join(str(min(n, 9)) for n in counts)
        expected.append(
            ("A", epoch_to_datetime(cutoff), signature if window_events else None)
        )
    cutoffs = make_df(
        spark,
        [("A", epoch_to_datetime(cutoff)) for cutoff in cutoff_epochs],
        CUTOFF_COLUMNS,
    )
    assert_same_rows(
        with_signature(cutoffs, "id", id_events(spark, A=history), rules), expected
    )


def test_witness_list_size_is_bounded(spark):
    history = [
        event(NEW_YEAR + n, **dict.fromkeys(IDENTIFIERS, str(n))) for n in range(3_000)
    ]
    assert len(witnesses(id_events(spark, A=history)).first().witnesses) == 2 * 9 * len(
        IDENTIFIERS
    )


def test_roll_up_preserves_literal_null_string_and_empty_lists(spark):
    pairs = [("A", "1"), ("B", "1"), ("A", "2"), ("C", None)]
    edges = make_df(spark, pairs, "id string, mobile string")
    hashes = [("A", "hA"), ("A", "hA"), ("B", "null"), ("C", "hC")]
    ids = make_df(spark, hashes, "id string, id_hash string")
    mobiles = make_df(
        spark, [("1", "h1"), (None, "null")], "mobile string, mob_hash string"
    )
    assert_same_rows(
        roll_up(edges, ids, "mobile"), [("1", 0, ["hA", "null"]), ("2", 0, ["hA"])]
    )
    per_id = merge_list_parts(roll_up(edges, mobiles, "id"), ["parts"])
    assert_same_rows(per_id, [("A", ["h1"]), ("B", ["h1"]), ("C", [])])


def test_hub_list_is_split_into_ordered_parts_without_data_loss(spark):
    fingerprints = [(str(n), f"h{n % 450}") for n in range(500)]
    pairs = [*((key, "hub") for key, _ in fingerprints), ("7", "own")]
    edges = make_df(spark, pairs, "id string, mobile string")
    parts = roll_up(
        edges, make_df(spark, fingerprints, "id string, id_hash string"), "mobile", 100
    )
    full_list = sorted({fingerprint for _, fingerprint in fingerprints})
    hub_parts = [("hub", n, full_list[100 * n : 100 * n + 100]) for n in range(5)]
    assert_same_rows(parts, [*hub_parts, ("own", 0, ["h7"])])
    assert_same_rows(
        merge_list_parts(parts, ["parts"]), [("hub", full_list), ("own", ["h7"])]
    )


LIST_PART_COLUMNS = "mobile string, part long, fingerprints array<string>"


@pytest.mark.parametrize(
    "texts", [[], ["", "12345678", "身份证号"], list(map(str, range(65)))]
)
def test_list_sizes_match_spark_array_size_in_bytes(spark, texts):
    parts = make_df(
        spark, [("1", 0, texts[:2]), ("1", 1, texts[2:])], LIST_PART_COLUMNS
    )
    merged = merge_list_parts(parts, ["parts"]).select("fingerprints")
    (row,) = merged._jdf.queryExecution().executedPlan().executeCollect()
    assert_same_rows(
        list_sizes(parts), [("1", 2, len(texts), row.getArray(0).getSizeInBytes())]
    )


def test_oversized_list_raises_instead_of_truncating(spark):
    rows = [
        ("hub", 1, ["c"]),
        ("hub", 0, ["a", "b"]),
        ("small", 0, ["a"]),
        ("small", 1, ["b"]),
    ]
    parts = make_df(spark, rows, LIST_PART_COLUMNS)
    expected = [("hub", ["a", "b", "c"]), ("small", ["a", "b"])]
    assert_same_rows(merge_list_parts(parts, ["out/parts"], max_bytes=64), expected)
    with pytest.raises(
        ListTooLargeError, match=r"\(mobile hub, .* 64\)\. .* from out/parts$"
    ):
        merge_list_parts(parts, ["out/parts"], max_bytes=63)


def test_fingerprint_join_shuffles_edges_once(spark):
    edges = make_df(spark, [("A", "1"), ("B", "1")], "id string, mobile string")
    fingerprints = make_df(
        spark, [("A", "null"), ("B", "null")], "id string, id_hash string"
    )
    plan = physical_plan(edge_fingerprints(edges, fingerprints, "id"))
    # The other shuffle deduplicates the fingerprints.
    assert plan.count("Exchange hashpartitioning") == 2
    assert_same_rows(roll_up(edges, fingerprints, "mobile"), [("1", 0, ["null"])])
    assert_same_rows(roll_up(edges, fingerprints, "mobile", 1), [("1", 0, ["null"])])
