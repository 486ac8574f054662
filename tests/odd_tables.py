"""Small test tables covering edge cases: ties, boundary values, nulls, duplicates and a hot IP address.

All data is synthetic, including the malformed lines.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.support import MIDNIGHT, at, encode_message

HOT_IP = "203.0.113.77"
EDGE_CASE_IPS = [
    "",
    " 192.0.2.1",
    "192.0.2.1\n",
    "１９２.0.2.1",
    "it's",
    "\uffff",
    "\U0001f916",
    "2001:db8::1",
]
HUMAN_IPS = [f"192.0.2.{host}" for host in range(12)]
SOURCES = ["DStream", "StructedStream"]


def _generate_events(rng: random.Random) -> list[tuple]:
    """Generate (seconds after midnight, category, IP, action) rows."""
    actions = ["click", "view"]
    rows = [
        (rng.randrange(-900, 900), rng.randrange(9), HOT_IP, rng.choice(actions))
        for _ in range(500)
    ]
    rows += [
        (-30, 1, "198.51.100.1", action) for action in ["click"] * 500 + ["view"] * 501
    ]
    rows += [
        (30, 1, "198.51.100.2", action) for action in ["click"] * 59 + ["view"] * 10
    ]
    for ip in HUMAN_IPS + EDGE_CASE_IPS:
        second, click_weight = rng.randrange(-5400, 0, 30), rng.choice([1, 3, 30])
        for _ in range(rng.randrange(1, 60)):
            second += rng.choice([0, 0, 1, 1, 1, 7, 7, 59, 60, 599, 600, 601])
            category = rng.choice([-1, 0, 1, 2, 3, 4, 2**31 - 1])
            rows.append(
                (second, category, ip, *rng.choices(actions, [click_weight, 1]))
            )
    # Build a chain of IPs in which each shares a click sequence with the next.
    for i in range(9):
        for ip in (f"198.18.0.{i}", f"198.18.0.{i + 1}"):
            rows += [(i * 60 + second, i, ip, "click") for second in (0, 20, 59)]
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for second, *message in _generate_events(rng):
        delay = rng.choice(
            [
                -45,
                0,
                0,
                0.5,
                3,
                11,
                60,
                60.000001,
                600,
                1800 if rng.random() < 0.2 else 5,
            ]
        )
        rows.append(
            (
                MIDNIGHT + second,
                *message,
                rng.choice(["a", "a", "a", "A", ""]),
                at(second + delay),
            )
        )
    rows += [
        (MIDNIGHT, 1, None, "click", "rare", at(second))
        for second in (-4000, -3400, -2799, 0, 0)
    ]
    rows += [(MIDNIGHT, None, HOT_IP, "click", "a", at(0))]
    rows += [
        (MIDNIGHT, 1, HOT_IP, action, "a", at(0))
        for action in (None, "", "CLICK", "click ", "hover")
    ]
    rows += [
        (time, 1, HOT_IP, "click", "a", at(-6000))
        for time in (None, -1, 0, MIDNIGHT * 1000 + 1, 2**63 - 1)
    ] * 6
    rng.shuffle(rows)
    return [(i * 7 - 100, *row) for i, row in enumerate(rows)]


def _generate_file_lines(messages: list[tuple]) -> list[tuple]:
    valid = encode_message(MIDNIGHT, 1, HOT_IP, "click")
    legacy = json.dumps(
        {"unix_time": MIDNIGHT * 1000, "category_id": 2, "ip": 7, "types": "view"}
    )
    malformed = [
        "",
        " \t",
        "{}",
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid + "x",
        valid.replace('"', "'"),
        "naïve, text",
        legacy,
    ]
    malformed += [
        valid.replace(": 1,", f": {category},")
        for category in ('"1"', "1.0", "2147483648")
    ]
    rows = [
        (partner, arrival, encode_message(*message))
        for _, *message, partner, arrival in messages
    ]
    rows += [("a", at(second), line) for line in malformed for second in (0, -20_000)]
    return [
        (f"{row[0]} +%.json", line_number, *row)
        for line_number, row in enumerate(rows, 1)
    ]


def _generate_topic_records(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    records = [
        (at(0), None),
        (
            at(0),
            encode_message(MIDNIGHT, 1, "?", "view").encode().replace(b"?", b"\xff"),
        ),
    ]
    for *_, written_at, line in lines:
        envelope = json.dumps(
            {"schema": {"type": "string", "optional": False}, "payload": line}
        )
        delivered = rng.choices([[line], [], [line, line], [envelope]], [90, 2, 6, 2])[
            0
        ]
        records += [(written_at, text.encode()) for text in delivered]
    return [
        (rng.choice([0, 0, 1, 5]), 2**32 + 3 * i, *record)
        for i, record in enumerate(records)
    ]


def _generate_offset_commits(rng: random.Random) -> list[tuple]:
    return 2 * [
        (group, partition, batch_id, 2**32 + rng.randrange(12_000), at(commit_second))
        for group, partitions in (("g", (0, 1, 9)), ("G", (5,)))
        for partition in partitions
        for batch_id, commit_second in enumerate((-30_000, -3000, -30, 0, 3000))
    ]


def _generate_block_writes(rng: random.Random) -> list[tuple]:
    rows = [("198.18.0.0", at(0), "manual"), ("198.18.0.6", at(0), "DStream")]
    for ip in [HOT_IP] * 12 + HUMAN_IPS[:6] + EDGE_CASE_IPS:
        second = rng.randrange(-3000, 0, 60)
        for _ in range(rng.randrange(1, 16)):
            second += rng.choice([0, 0, 0.25, 5, 60, 600, 600, 600.000001])
            rows.append((ip, at(second), rng.choice(SOURCES)))
    return rows


def _generate_partial_aggregates(rng: random.Random) -> list[tuple]:
    window_bounds = [(at(start), at(start + 600)) for start in (-600, -60, 0)] * 3 + [
        None,
        (None, at(0)),
        (at(0), at(60)),
    ]
    return [
        (
            rng.choice([HOT_IP, None, "198.51.100.2", *HUMAN_IPS[:4]]),
            rng.choice(window_bounds),
            rng.randrange(5),
            rng.randrange(2),
            rng.choices([None, *range(7)], k=rng.randrange(4)),
            rng.choice([None, *map(at, range(9))]),
        )
        for _ in range(80)
    ]


def _generate_config_lines() -> list[tuple]:
    def make_structured_config(minutes: object, slide: object) -> list[str]:
        values = {
            "window.duration.min": minutes,
            "slide.duration.sec": slide,
            "cassandra.ttl": 90,
        }
        return [f" sstreaming.{key} = {value}" for key, value in values.items()]

    def make_dstream_config(minutes: object, slide: object) -> list[str]:
        values = {
            "window.duration.min": minutes,
            "window.slide.min": slide,
            "cassandra.ttl": "007",
        }
        return [f"dstreaming.{key}={value}" for key, value in values.items()]

    profiles = {
        "../uneven": [
            *make_structured_config(0, 1),
            *make_structured_config(5, 140),
            *make_dstream_config(16, 7),
            "# sstreaming.cassandra.ttl=1",
            "no value",
        ],
        "": [*make_structured_config(2, 300), *make_dstream_config(3, 25)],
        "refused": [*make_structured_config(10, "+60"), *make_dstream_config("1.5", 1)],
    }
    return [
        (name, line_number, line)
        for name, lines in profiles.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _generate_site_log(rng: random.Random) -> list[tuple]:
    # 02:30 on this date falls in the DST gap of the session time zone.
    times = [
        at(9000).replace(tzinfo=None) + timedelta(hours=21.5 * step)
        for step in range(9)
    ]
    props = [json.dumps({"k": k}) for k in (*range(8), "1", 1.5, None)] + [
        None,
        "{'k': 1}",
    ]
    event_types = ["click", "click", "click", "view", "error", None]
    return [
        (
            i // 2,
            rng.choice([None, *times]),
            rng.choice([None, 1, 2]),
            rng.choice(event_types),
            0,
            rng.choice(props),
        )
        for i in range(200)
    ]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    messages = _generate_messages(rng)
    lines = _generate_file_lines(messages)
    dates = [None, at(-90_000), at(0), at(2500)]
    sources = [None, "manual", *SOURCES]
    return {
        "messages": messages,
        "partner_lines": lines,
        "topic_records": _generate_topic_records(rng, lines),
        "offset_commits": _generate_offset_commits(rng),
        "block_writes": _generate_block_writes(rng),
        "block_list": [
            (ip, rng.choice(dates), rng.choice(sources))
            for ip in [HOT_IP, *HUMAN_IPS, *EDGE_CASE_IPS[:4]]
        ],
        "window_partials": _generate_partial_aggregates(rng),
        "ip_labels": [
            (ip, rng.random() < 0.4, rng.random() < 0.3)
            for ip in [HOT_IP, "idle", *HUMAN_IPS, *EDGE_CASE_IPS]
        ],
        "detector_settings": _generate_config_lines(),
        "events": _generate_site_log(rng),
    }
