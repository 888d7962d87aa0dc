"""Small edge-case tables with nulls, duplicates, ties, boundary values and one hot key each.

All data is synthetic, including the addresses and the corrupted messages.
"""

import json
import random

from tests.support import BASE_TIME, timestamp_at

_random = random.Random(7)
_random_choice = _random.choice

VALID_EMAILS = [
    "a@b.co",
    "A@B.CO",
    "a.b+c-d@x-y.z.org",
    "_@_._",
    "1@2.3",
    "a@b.c-d",
    "z@z.zz",
]
NEAR_MISS_EMAILS = [
    "a@b",
    "a@b-c",
    "a..b@c.de",
    "a@b.co.",
    "a@b.co,",
    "é@b.co",
    "a@b.co\r",
    "a@b.co\n",
]
WORDS = ["", "Hot", "a\tb", "x,1)", "(", "\\n", "é", "é", "😀", "￮", "a ", " "]
LONG_EMAIL = "a." * 5000 + "a@b.co"
METRIC_KINDS = ["histogram", "meter", "counter", "gauge"]


def _generate_event_times(count: int, span_seconds: int) -> list[float]:
    """Return sorted, bursty event times, many of them tied or exactly on a boundary."""
    burst_starts = [
        _random.randrange(0, span_seconds, 60) for _ in range(max(count // 40, 6))
    ]
    offsets = [0, 0, 0.001, 4.999, 5, 9.999, 10, 12, 15, 49.999, 50, 55, 59.999, 60]
    return sorted(
        _random_choice(burst_starts) + _random_choice(offsets) for _ in range(count)
    )


def _simulate_delivery(rows: list[tuple]) -> list[tuple]:
    """Add arrival sequence numbers, simulating late rows and duplicates delivered far apart."""
    delays = {
        idx: _random_choice([0] * 9 + [len(rows) // 2]) for idx in range(len(rows))
    }
    arrival_order = sorted(delays, key=lambda idx: idx + delays[idx])
    sequenced_rows = [
        (3 * seq - 10, *rows[idx]) for seq, idx in enumerate(arrival_order)
    ]
    return sequenced_rows + _random.sample(sequenced_rows, len(rows) // 10)


def _generate_line() -> str | None:
    if _random.random() < 0.15:
        return _random_choice([None, "", " ", "   "])
    vocabulary = (
        ["hot"] * 14
        + WORDS
        + NEAR_MISS_EMAILS
        + _random_choice([VALID_EMAILS[:3], VALID_EMAILS[3:6], VALID_EMAILS[6:]])
    )
    return " ".join(
        _random.choices(vocabulary, k=_random.randint(1, 30))
    ) + _random_choice(["", "", "  "])


def _generate_text_lines() -> list[tuple]:
    rows = []
    for seq, time in enumerate(_generate_event_times(700, 7500)):
        delay = _random_choice([0, 0, 0.2, 3, 11, 30, -30, 30.001, -30.001, 4000, None])
        sent_at = None if delay is None else timestamp_at(time - delay)
        rows.append(
            (
                3 * seq - 5,
                _random_choice([1, 1, 1, 2, 3, 4, 5, 9]),
                timestamp_at(time),
                sent_at,
                _generate_line(),
            )
        )
    return rows + [
        (
            5000,
            1,
            timestamp_at(7700),
            BASE_TIME.replace(year=1970),
            f"{LONG_EMAIL} {LONG_EMAIL}!",
        ),
        (5001, 6, timestamp_at(7720), BASE_TIME.replace(year=1969, second=3), "old"),
        (5002, 7, timestamp_at(7740), None, "   "),
        (5003, 10, timestamp_at(7760), None, None),
    ]


def _generate_registration(series_id: int) -> tuple:
    kind = (
        METRIC_KINDS[(series_id - 1) % 4]
        if series_id <= 36
        else _random_choice(["timer", "Histogram", "meter "])
    )
    metric_names = {
        "histogram": ["latencyMicros", "latencyMicros", "payload bytes"],
        "counter": ["recordsIn", "recordsDropped", "丢弃", "重试"],
        "gauge": ["queueDepth", "queueDepth", "heap.used", "heap-used"],
    }.get(kind, ["x😀y", ""])
    variables = {"<job_id>": "j1", "<operator_id>": "o1", "<subtask_index>": "0"}
    if series_id <= 4:
        return (
            1,
            kind,
            ["app"],
            metric_names[0],
            variables | {"<host>": _random_choice(["h1", "h2"])},
        )
    edge_case_overrides = [
        {"<job_id>": _random_choice(["j2", "", None])},
        {"<subtask_index>": _random_choice(["1", None]), "<operator_name>": "Map"},
        {"<host>": _random_choice(["h1", "h}", None]), "<job_name>": 'say "hi"\n\\ 😀'},
        {"<name>": _random_choice(["my name", None])},
        {"<cluster>": "c2", "host": "bare", "x": "short", "": "none", "<>": "empty"},
        {"<a-b>": "1", "<a.b>": None, "😀k😀": "2", "￮k>": "3"},
    ]
    for override in _random.sample(edge_case_overrides, 2):
        variables |= override
    scope = _random_choice([["app"], ["app"], [], ["web.shop", None, "阶段"], [None]])
    return (
        _random.randint(1, 9),
        kind,
        scope,
        _random_choice(metric_names),
        _random_choice([variables] * 7 + [{}]),
    )


def _generate_lifecycle_events() -> list[tuple]:
    initial_events = [
        (series_id, timestamp_at(0), "add", *_generate_registration(series_id))
        for series_id in range(1, 21)
    ]
    later_events = []
    for time in _generate_event_times(160, 14000):
        series_id = _random_choice([5] * 15 + list(range(5, 42)))
        # Occasionally re-register a series with a different metric type.
        registered_as = _random_choice([series_id] * 5 + [series_id + 1])
        action = _random_choice(["add", "add", "add", "remove", "remove", "touch"])
        later_events.append(
            (
                series_id,
                timestamp_at(time),
                action,
                *_generate_registration(registered_as),
            )
        )
    return _simulate_delivery(
        initial_events
        + later_events
        + [(45, timestamp_at(100), "remove", *_generate_registration(45))]
    )


def _samples() -> list[tuple]:
    series_ids = [1] * 45 + [2, 3] * 6 + list(range(4, 30)) + [45, 99]
    values = [None, 0, -7, 1, 2, 3, 4, 5, 7, 8, 8, 9, 1023, 1024, 2**35]
    return _simulate_delivery(
        [
            (_random_choice(series_ids), timestamp_at(time), _random_choice(values))
            for time in _generate_event_times(3000, 14000)
        ]
    )


def _generate_gauge_samples() -> list[tuple]:
    numeric_values = ["1", "2", "-3.50", "2.5E-4", "1e3", "0", "12"]
    non_numeric_values = [
        None,
        '"42"',
        '"NaN"',
        '""',
        "true",
        "[1,\n2]",
        '{"b":1.0,"a":null}',
        "01",
        "1 x",
        "",
    ]
    series_ids = [4] * 10 + [5, 8, 12, 16, 20, 24, 98]
    rows = [
        (
            _random_choice(series_ids),
            timestamp_at(time),
            _random_choice(numeric_values * 3 + non_numeric_values),
        )
        for time in _generate_event_times(700, 14200)
    ]
    return _simulate_delivery(
        rows + [(28, timestamp_at(second), "0.1") for second in range(30)]
    )


def _generate_report(worker_id: int, minute: int, kind: str) -> dict:
    values_by_kind = {
        "counter": {"count": _random_choice([minute, 5 * minute, 2.0, "3"])},
        "meter": {"count": minute, "rate": _random_choice([0.5, 2, 1e-7, "NaN"])},
        "gauge": {"value": _random_choice([1, 2.5, None, "7", True, [1]])},
        "histogram": {
            "count": 9,
            "p99": _random_choice([50000, 50000.5, 70000, 9e4, 6e4, 8e4, "NaN"]),
        },
    }
    labels = [("worker_id", f"w{worker_id}"), ("a", "1"), ("a.b", 'q"'), ("gone", None)]
    report = {
        "cluster": [None, "c1", "c1"][worker_id],
        "type": kind,
        "name": f"app_{kind}",
        "host": ["h1", None, "h2"][worker_id],
        "time_stamp": int(timestamp_at(60 * minute).timestamp() * 1000)
        + [
            0,
            30_000 * (minute % 2),
            7,
        ][worker_id],
        "metric": dict(_random.sample(labels, len(labels))) if worker_id < 2 else {},
        "value": values_by_kind[kind],
    }
    return dict(_random.sample(list(report.items()), len(report)))


def _generate_topic_messages() -> list[tuple]:
    payloads = [
        json.dumps(_generate_report(worker_id, minute, kind))
        for minute in range(40)
        for worker_id in range(3)
        if _random.random() < 0.85
        for kind in METRIC_KINDS + [_random_choice(METRIC_KINDS)]
        if _random.random() < 0.9
    ]
    valid_report = _generate_report(0, 50, "counter") | {"value": {"count": 1}}
    invalid_values = {
        "type": ["Counter", None, 1],
        "name": [None, 7],
        "time_stamp": ["1704067200000", 1704067200000.0, None],
        "value": [None, [1], '{"count":1}'],
    }
    payloads += [
        json.dumps(valid_report | {field: value})
        for field in invalid_values
        for value in invalid_values[field]
    ]
    payloads += [
        json.dumps(valid_report | {"name": f"n{idx}", "metric": metric})
        for idx, metric in enumerate([None, [1]])
    ]
    valid_json = json.dumps(valid_report)
    payloads += [
        None,
        "",
        "null",
        "[1,2]",
        "{}",
        valid_json[:-1],
        valid_json + "}",
        valid_json + "]",
        valid_json * 2,
    ]
    payloads += [
        valid_json.replace('"', "'"),
        f" {valid_json}\n",
        valid_json.replace("counter", "\\u0063ounter"),
    ]
    keys = [None, "", "k", "é"]
    return _simulate_delivery(
        [
            (_random_choice("aab"), timestamp_at(idx), _random_choice(keys), payload)
            for idx, payload in enumerate(payloads)
        ]
    )


_DOCUMENT_BODIES = [
    None,
    "",
    "\n",
    "\r",
    "a@b.co\r\r\nb\rc\n\n \r\n",
    "a@b.co x\r\na@b.co",
    "x y\x85\r",
]
_KAFKA_CONFIG = {"bootstrap.servers": "bus.example:9092"}

TABLES = {
    "documents": list(
        enumerate(_DOCUMENT_BODIES * 2 + [_generate_line() for _ in range(20)])
    ),
    "gauge_samples": _generate_gauge_samples(),
    "incident_reviews": [
        (
            review_id,
            _random_choice([1, 1, 5, 77]),
            timestamp_at(300 * _random.randrange(46)),
            _random_choice([True, False, None]),
        )
        for review_id in range(60)
    ],
    "metric_lifecycle": _generate_lifecycle_events(),
    "metric_samples": _samples(),
    "metric_series": [
        (series_id, *_generate_registration(series_id)) for series_id in range(1, 41)
    ],
    "reporter_configs": [
        (
            1,
            _KAFKA_CONFIG
            | {
                "cluster": "c1",
                "topic": "ops.metrics",
                "keyBy": "name",
                "prop.acks": "1",
            },
        ),
        (
            2,
            _KAFKA_CONFIG
            | {"topic": None, "keyBy": None, "prop.gone": None, "Prop.acks": "0"},
        ),
        (
            3,
            _KAFKA_CONFIG
            | {"keyBy": "metric", "prop.bootstrap.servers": "other.example:9092"},
        ),
        (
            4,
            _KAFKA_CONFIG
            | {"keyBy": "value", "topic": "a/b=c", "prop.prop.x": "y=z", "prop.": "e"},
        ),
        (
            5,
            _KAFKA_CONFIG
            | {"keyBy": "cluster", "topic": "", "prop.a": "1", "prop.a.b": "2"},
        ),
        (6, _KAFKA_CONFIG | {"keyBy": "job_name", "topic": "007"}),
        (7, {"cluster": "c7", "prop.bootstrap.servers": "other.example:9092"}),
        (8, {"bootstrap.servers": None}),
    ],
    "text_captures": [
        (capture_id, 1, timestamp_at(0), body)
        for capture_id, body in enumerate(_DOCUMENT_BODIES * 2)
    ],
    "text_feeds": [
        (1, "h1", 1, 'job "one"'),
        (2, "", 65535, None),
        (3, None, 80, "j"),
        (4, "h4", None, "j"),
        (5, "h5", 65536, "j"),
        (7, "h7", 80, "j"),
        (8, "h8", 0, "j"),
    ],
    "text_lines": _generate_text_lines(),
    "topic_messages": _generate_topic_messages(),
}
