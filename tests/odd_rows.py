"""Generate a small edge-case dataset with boundary values, ties, duplicates and malformed values.

All IDs, numbers and texts are synthetic.
"""

import random

import pyarrow.parquet as pq

from riskweave.sources.schemas import EVENT_ATTRIBUTES, SCHEMAS
from tests.support import DAY, NEW_YEAR, data_dir, epoch_to_datetime

IDS = ["A", "B", "C", "a", "D 1,", "7", "身份", *(f"ID{n}" for n in range(12))]
MOBILES = ["7", "100", "0100", " 100", "+100", *(str(200 + n) for n in range(14))]
MISSING = [None, ""]

DATES = [
    "2024-01-01",
    "2024-01-01 00:00:00",
    "2024-01-01 00:00:01",
    "2023-12-31 23:59:59",
    "2023-03-12 02:30:00",
    "2023-12-02",
    "2024-01-08",
    "2024-02-29",
    "2022-01-10",
    "1969-12-31",
]
BAD_DATES = [
    "2023-02-29",
    "2024-01-01 24:00:00",
    "2024-01-01T00:00:00",
    "2024-1-1",
    "2024-01-01\n",
    " 2024-01-01",
    "２０２４-01-01",
    "0000-01-01",
    "null",
    *MISSING,
]
BAD_TIMES = [
    "170406720",
    "+170406720",
    " 1704067200",
    "170406720.5",
    "１７０４０６７２００",
    *MISSING,
]
BAD_CONTACT_LISTS = [
    "('100',)",
    "['100',]",
    "['100'",
    "None",
    "[0100]",
    " ['100']",
    "list(range(3))",
    "[,]",
]

# Event ages, in seconds, that fall on a window, period or burst boundary.
BOUNDARY_AGES = [
    days * DAY for days in (-7, -1, 0, 1, 7, 30, 31, 90, 180, 360, 720, 721)
]
TIME_OFFSETS = [0, 0, 1, -1, 18_000, 18_001, -18_000, -18_001, 21_600, 36_001]

TOKENS = [
    "idcnt_2",
    "mobid_1",
    "android",
    "web_1",
    "mon0_Loan_2",
    "mon0_Loan_0",
    "mon_Loan_1",
    "mon3__1",
    "monthend_Loan_0",
    "night_Appeal_1",
    "-1100_Loan_2",
    "+1100_Loan_2",
    "11100_Nope_2",
    "11100__2",
    "tlen_Loan_3",
    "lend00_Loan_1",
    "a_b_c_d",
    "_",
    "__",
    "NULL",
    "null",
    ";",
    "\n",
    "",
    "x\ty",
    chr(0x1F600),
    chr(0xFFFF),
]


def _random_contact_list(rng: random.Random) -> str | None:
    if rng.random() < 0.55:
        return rng.choice([*MISSING, None, None, "[]", *BAD_CONTACT_LISTS])
    size = 70 if rng.random() < 0.04 else rng.randrange(1, 5)
    pool = [*MOBILES, "", "1, 2", "１２", *map(str, range(300, 300 + 3 * size))]
    entries = rng.choices(pool, k=size)
    return (
        "["
        + ", ".join(rng.choice(["'{}'", "u'{}'", '"{}"']).format(e) for e in entries)
        + "]"
    )


def _random_event(rng: random.Random) -> dict[str, str | None]:
    epoch = NEW_YEAR - rng.choice(BOUNDARY_AGES) + rng.choice(TIME_OFFSETS)
    person_idx = (
        min(rng.randrange(len(IDS)), rng.randrange(len(IDS)))
        if rng.random() < 0.7
        else 0
    )
    event_time = f"{epoch}{rng.choice(['', '', '123', '.5'])}"
    return {
        "eventoccurtime": event_time if rng.random() < 0.93 else rng.choice(BAD_TIMES),
        "partnercode": rng.choice(
            ["lend00"] * 6 + ["cash59", "pay06", "LEND00", *MISSING]
        ),
        "eventtype": rng.choice(
            ["Loan"] * 6 + ["LOAN", "Login", "Repay", "a b", *MISSING]
        ),
        "idnumber": IDS[person_idx] if rng.random() < 0.9 else rng.choice(MISSING),
        "accountmobile": (
            MOBILES[person_idx] if rng.random() < 0.7 else rng.choice(MOBILES + MISSING)
        ),
        "deviceid": rng.choice(
            [*MISSING, f"d{person_idx}", f"d{person_idx // 2}-{rng.randrange(14)}"]
        ),
        "accountemail": rng.choice([*MISSING, f"{person_idx}@example.com"]),
        "qqnumber": rng.choice([*MISSING, None, f"d{person_idx + 1}"]),
        "contact_mobile": _random_contact_list(rng),
    }


def _histories(rng: random.Random, events: list[dict], key: str) -> list[tuple]:
    grouped_events = {}
    for event in events:
        if rng.random() < 0.9:
            sparse_event = {
                name: v
                for name, v in event.items()
                if v is not None or rng.random() < 0.5
            }
            grouped_events.setdefault((event[key], rng.randrange(2)), []).append(
                {**sparse_event, "other": "x"}
            )
    rows = [
        (entity, [*history, None, history[0]])
        for (entity, _), history in grouped_events.items()
    ]
    timestamp_only_row = ("bare", [{"eventoccurtime": str(NEW_YEAR - 5)}])
    shared_contact_rows = [
        (
            f"twin{n}",
            [
                {
                    "eventoccurtime": str(NEW_YEAR),
                    "contact_mobile": str(list(range(size))),
                }
            ],
        )
        for n, size in enumerate([4, 5, 5, 10, 11])
    ]
    return [
        *rows,
        rows[0],
        *shared_contact_rows,
        timestamp_only_row,
        ("idle", []),
        ("idle", None),
        (None, None),
    ]


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for each non-static input table, keyed by table name."""
    rng = random.Random(seed)
    events = [_random_event(rng) for _ in range(900)]
    feed_events = [
        *(_random_event(rng) for _ in range(400)),
        *events[:40],
        *events[:10],
    ]
    feed_rows = [
        (
            n,
            epoch_to_datetime(
                NEW_YEAR + rng.choice([-0.5, 0, DAY, DAY + 0.9, DAY + 1])
            ),
            *(fields[name] for name in EVENT_ATTRIBUTES),
        )
        for n, fields in enumerate(feed_events)
    ]
    applications = [
        (
            rng.choice([*IDS, "bare", "idle", "new", *MISSING]),
            rng.choice([*MOBILES, "9", *MISSING]),
            rng.choice(DATES * 3 + BAD_DATES),
        )
        for _ in range(140)
    ]
    documents = [
        " ".join(
            [
                *rng.choices(TOKENS, k=rng.randrange(45)),
                rng.choice([*IDS, ""]),
                rng.choice(DATES + BAD_DATES[:-2]),
            ]
        )
        + rng.choice(["", "", ",note x", " "])
        for _ in range(60)
    ]
    documents += [
        *documents[:5],
        None,
        "",
        " ",
        "one",
        "A 2024-01-01",
        ",idcnt_1 A 2024-01-01",
    ]
    timestamps = [
        None,
        *(
            epoch_to_datetime(NEW_YEAR + offset)
            for offset in (-40 * DAY, -1, -0.5, 0, 0.5, DAY)
        ),
    ]
    return {
        "applications": [
            *applications,
            *applications[:9],
            ("bare", "bare", "2024-01-01"),
        ],
        "id_histories": _histories(rng, events, "idnumber"),
        "mobile_histories": _histories(rng, events, "accountmobile"),
        "event_feed": [*feed_rows, *feed_rows[::9]],
        "token_documents": list(enumerate(documents)),
        "loan_outcomes": [
            (
                n,
                *map(
                    rng.choice,
                    (IDS + MISSING, timestamps, [True, False, False, None], timestamps),
                ),
            )
            for n in range(3, len(documents) + 5)
        ],
    }


def generate_with_smallest_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return the smallest test dataset (sf0.001) with the generated rows appended."""
    generated = generate_tables(seed)
    tables = {}
    for name, schema in SCHEMAS.items():
        base_table = pq.read_table(
            f"{data_dir('sf0.001')}/{name}.parquet", columns=schema.names
        )
        tables[name] = [
            tuple(row.values()) for row in base_table.to_pylist()
        ] + generated.get(name, [])
    return tables
