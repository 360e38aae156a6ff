"""Small synthetic test datasets with many ties, nulls, duplicates and malformed records."""

import json
import random
from decimal import Decimal
from pathlib import Path

from millrace.sources.datasets import SCHEMAS
from tests.support import START, add_file, timestamp_at

WORDS = [
    "a",
    "a",
    "a",
    "b",
    "b",
    "A",
    "",
    " ",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
]
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
WORDS += ["\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
EVENT_TYPES = [
    "tap",
    "tap",
    "Tap",
    "",
    "null",
    "a/b|c",
    'say "hi"',
    "\\N",
    "two\r\nlines",
    " x ",
    "y" * 300,
]
ACCOUNTS = ["", *"abcdefghijklmn"]
LINKS = ["", "x", "x", "X", "y", "z", "u", "v", "w"]

# Deliberately corrupted payloads.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"ping",
    b"17",
    b"null",
    b'"ok"',
    b'[{"userId":1}]',
    b'{"userId":1',
    b"{}",
    b"\xc2Ho",
]


def _generate_api_payload(rng: random.Random, second: int) -> bytes:
    epoch = (
        int(START.timestamp()) + second - rng.choice([0, 0, 1, 300, 301, -5, 90_000])
    )
    event = {
        "userId": rng.choice([1, 1, 2, 3, "3", "+04", 5.9, -7.9, 1e3, -1, 2**31 - 1]),
        "appSessionId": rng.choice(["s", "s", "t", "S", ""]),
        "eventId": rng.choice([1, 2, "2", -1]),
        "eventType": rng.choice(EVENT_TYPES),
        "timestamp": rng.choice(
            ["/Date({})/", "/Date({}-0700)/", "(2)\n/Date({})/ (utc)", "/Date(0)/"]
        ).format(epoch),
    }
    invalid_values = [
        None,
        True,
        [1],
        {"userId": 1},
        "12.5",
        " 7",
        "7\n",
        2**31,
        12,
        "/Date(-5)/",
        "/Date(253402300800)/",
    ]
    if rng.random() < 0.3:
        event[rng.choice(list(event))] = rng.choice(invalid_values)
    if rng.random() < 0.1:
        field = rng.choice(list(event))
        event[field.upper()] = event.pop(field)
    return json.dumps(
        event, indent=rng.choice([None, None, 1]), ensure_ascii=rng.random() < 0.5
    ).encode()


def _generate_page_payload(rng: random.Random, second: int) -> bytes:
    epoch = int(START.timestamp()) + second - rng.choice([0, 0, 600, 601, -70])
    page_view = {
        "time": rng.choice(
            [epoch, epoch, epoch, str(epoch), epoch + 0.75, -61, "soon", None, 2**31]
        ),
        "userid": rng.choice([1, 2, 3, "003", 4, -1, "guest", None]),
        "pagename": rng.choice([*WORDS, *WORDS, 404, None]),
    }
    return json.dumps(page_view).encode()


def _generate_message_log(rng: random.Random) -> list[tuple]:
    rows = []
    for topic, generate_payload in (
        ("api_events", _generate_api_payload),
        ("page_views", _generate_page_payload),
    ):
        payloads = list(MALFORMED_PAYLOADS)
        for partition, offset in enumerate([0, 250, 2**32 - 20]):
            for step in range(60):
                second = rng.randrange(16) * 300
                payloads.append(
                    rng.choice(payloads)
                    if rng.random() < 0.4
                    else generate_payload(rng, second)
                )
                key = rng.choice([None, b"", b"k", b"\xff"])
                rows.append(
                    (
                        topic,
                        partition,
                        offset,
                        timestamp_at(second + rng.choice([0, 0, 1e-6])),
                        key,
                        payloads[-1],
                    )
                )
                offset += (
                    2**33 if (partition, step) == (1, 50) else rng.choice([1, 1, 1, 3])
                )
    return rows


def _generate_batch_ranges(rng: random.Random) -> list[tuple]:
    rows = []
    for consumer in ("steady", "rewinding", "wild"):
        for topic in ("api_events", "page_views", "unknown"):
            for partition, first_offset in rng.sample(
                [(0, 0), (1, 250), (2, 2**32 - 20), (9, 0)], 3
            ):
                start_offset = first_offset - 2
                for txid in rng.sample(range(1, 12), 7):
                    for attempt in range(rng.choice([1, 1, 2])):
                        end_offset = start_offset + rng.choice([0, 5, 9, 14, -3])
                        if consumer == "wild" and rng.random() < 0.3:
                            end_offset = rng.choice([0, 2**62])
                        saved_at = timestamp_at(rng.randrange(-1, 17) * 300)
                        source_metadata = rng.choice(
                            ["one", "one", "two", None]
                        ), rng.choice([("b.invalid", 1), None, None])
                        rows.append(
                            (
                                consumer,
                                topic,
                                partition,
                                txid,
                                attempt,
                                start_offset,
                                end_offset,
                                saved_at,
                                *source_metadata,
                            )
                        )
                    start_offset += (
                        rng.choice([-8, 4, 9]) if consumer == "rewinding" else 9
                    )
    return rows


def _generate_sentence(rng: random.Random) -> str | None:
    whitespace_tokens = [
        "a\tb",
        "c\n",
        "\x0b",
        "\N{NO-BREAK SPACE}",
        "\N{LINE SEPARATOR}",
    ]
    tokens = rng.choices([*WORDS, *whitespace_tokens], k=rng.randrange(7))
    return rng.choice([" ".join(tokens)] * 8 + [None, "  "])


def _generate_metric_state(rng: random.Random) -> list[tuple]:
    rows = []
    for user_id in range(3, 12):
        for metric in ("calls", "Calls"):
            previous_state = rng.choice([(None, None, None), (2, 20, Decimal("2.50"))])
            rows.append(
                (
                    user_id,
                    metric,
                    5,
                    50,
                    Decimal("7.25"),
                    rng.choice([1, 2, 2, 3, 5, 9]),
                    *previous_state,
                )
            )
    return rows


def generate_datasets(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every dataset, keyed by dataset name."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_join_input(values: list) -> list[tuple]:
        user_ids = [1, 1, 1, 2, 3, 4, None]
        return [
            (
                choice(user_ids),
                choice(values),
                timestamp_at(rng.randrange(30) * 15 + choice([0, 0, 1e-6])),
            )
            for _ in range(60)
        ]

    datasets_allowing_duplicates = {
        "batch_ranges": _generate_batch_ranges(rng),
        "word_stream": [
            (
                choice([1, 2, 3, 7, 70_000]),
                n % 3,
                n,
                choice(
                    [timestamp_at(n), timestamp_at(n * 3), timestamp_at(n / 7), None]
                ),
                choice([*WORDS, None]),
            )
            for n in range(240)
        ]
        + [
            (0, 9, 0, timestamp_at(0), None),
            (5, 9, 1, None, None),
            (7, 9, 2, timestamp_at(1_200), "b"),
        ],
        "post_feed": [
            (
                n,
                timestamp_at(rng.randrange(24) * 900),
                choice([*ACCOUNTS, "nobody", None]),
                _generate_sentence(rng),
                choice([*LINKS, None]),
            )
            for n in range(80)
        ],
        "follower_lists": [
            (
                choice(ACCOUNTS),
                choice(
                    [None]
                    + [rng.choices([*ACCOUNTS, "leaf", None], k=rng.randrange(5))] * 5
                ),
            )
            for _ in range(24)
        ],
        "rank_updates": [
            (
                n,
                timestamp_at(rng.randrange(40) * choice([1, 1, 200])),
                choice("pq"),
                choice([*ACCOUNTS, *WORDS, None]),
            )
            + (choice([0, 0, 1, 2, 2, 5, 9, -1, None]), choice([9, None]))
            for n in range(200)
        ],
        "metric_batches": [
            (
                choice([2, 3, 5]),
                choice([0, 0, 1, 2]),
                choice([*range(9), None]),
                choice(["calls", "Calls", "", None]),
            )
            + (
                choice([1, 2**33, None]),
                choice([Decimal("0.10"), Decimal("-3.05"), None]),
            )
            for _ in range(120)
        ],
        "gender_feed": generate_join_input(["f", "m", "", None]),
        "age_feed": generate_join_input([20, 31, -4, None]),
        "city_feed": generate_join_input(["p", "P", None]),
        "conversations": [
            (n // 3, n % 3, "user", _generate_sentence(rng)) for n in range(20)
        ],
    }
    arg_generators = {
        "words": lambda: _generate_sentence(rng),
        "exclaim": lambda: _generate_sentence(rng),
        "Words": lambda: "a",
    }
    arg_generators |= {
        "reach": lambda: choice([*LINKS, "unknown", None]),
        "visitors": lambda: choice([*WORDS, "unknown", None]),
    }
    return {
        name: rows + rng.sample(rows, len(rows) // 5)
        for name, rows in datasets_allowing_duplicates.items()
    } | {
        "message_log": _generate_message_log(rng),
        "metric_state": _generate_metric_state(rng),
        "documents": [(n, _generate_sentence(rng), "en", "test", 0) for n in range(60)],
        "rpc_requests": [
            (
                n,
                timestamp_at(rng.randrange(24) * 900),
                service,
                arg_generators[service](),
            )
            for n, service in enumerate(rng.choices(list(arg_generators), k=90))
        ],
        # Drop some rows at random so that the set of partitions changes between retries.
        "failover_ranges": [
            (f"moving {consumer}", *rest)
            for consumer, *rest in _generate_batch_ranges(rng)
            if rng.random() < 0.8
        ],
    }


def write_datasets(
    data_dir: Path, datasets: dict[str, list[tuple]], num_files: int = 1
) -> Path:
    """Shuffle each dataset's rows and write them round-robin to ``num_files`` Parquet files."""
    rng = random.Random(num_files)
    for name, rows in datasets.items():
        shuffled = rng.sample(rows, len(rows))
        for file_index in range(num_files):
            add_file(
                data_dir / f"{name}.parquet",
                shuffled[file_index::num_files],
                SCHEMAS[name],
            )
    return data_dir
