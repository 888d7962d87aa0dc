"""Tests for column expressions. All email addresses and malformed JSON are synthetic."""

import json
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import (
    BASE_TIME,
    timestamp_at,
    epoch_seconds_at,
    create_df,
    collect_sorted_rows,
)
from ticktally.functions import clock, json_text, naming, text
from ticktally.functions.messages import (
    MESSAGE_FIELDS,
    message_prefix,
    message_json,
    message_key,
    message_suffix,
)
from ticktally.functions.statistics import QUANTILES
from ticktally.operators.metrics import histogram

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type="string") -> list:
    """Evaluate the expression for each input value, supplied as column ``x``."""
    df = create_df(spark, list(enumerate(values)), f"place long, x {data_type}")
    return [row[1] for row in collect_sorted_rows(df.select("place", expression))]


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_split_into_tokens(spark):
    cases = {
        "a b a": ["a", "b", "a"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a b  ": ["a", "b"],
        "": [""],
        "   ": [],
        "a\tb": ["a\tb"],
        "a\t ": ["a\t"],
        "a ": ["a "],
        None: [],
    }
    assert evaluate(spark, text.split_into_tokens(col("x")), cases) == list(
        cases.values()
    )


def test_split_into_lines_matches_reference_on_all_short_strings(spark):
    def split_lines(body):
        lines = body.removesuffix("\n").split("\n") if body else []
        return [line.removesuffix("\r") for line in lines]

    bodies = generate_all_strings("a\r\n ", 5)
    assert evaluate(spark, text.split_into_lines(col("x")), bodies) == [
        split_lines(body) for body in bodies
    ]


def test_email_validation_matches_regex_on_all_short_tokens(spark):
    tokens = generate_all_strings("a@.-+", 7) + [
        "a@b.co\n",
        "a@b.co\r",
        "é@b.co",
        "a@b.٣",
        "a@a.a-a.a",
    ]
    expected = [
        bool(re.fullmatch(text.EMAIL_PATTERN, token, re.ASCII)) for token in tokens
    ]
    assert evaluate(spark, text.is_address(col("x")), tokens) == expected


def test_emails_with_many_segments_do_not_overflow_the_stack(spark):
    email = "a." * 50_000 + "a@" + "b-" * 50_000 + "b." * 50_000 + "c"
    assert evaluate(spark, text.is_address(col("x")), [email, email + "."]) == [
        True,
        False,
    ]
    assert evaluate(spark, text.extract_emails(col("x")), [f"{email}. {email}"]) == [
        [email]
    ]


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from(["a@b.c", " ", " ", "\t", "\n", ".", "é"])),
        min_size=20,
    )
)
def test_extract_emails_returns_valid_tokens(spark, line_fragments):
    lines = ["".join(fragments) for fragments in line_fragments]
    valid_tokens = F.filter(text.split_into_tokens(col("x")), text.is_address)
    assert evaluate(spark, text.extract_emails(col("x")), lines) == evaluate(
        spark, valid_tokens, lines
    )


@few_examples
@given(st.lists(st.text(), min_size=20))
def test_sanitize_replaces_each_unsafe_code_point_once(spark, names):
    names = [*names, "a.b-c d:e", "延迟ms", "x😀y"]
    expected = [re.sub(naming.UNSAFE_CHAR_PATTERN, "_", name) for name in names]
    assert evaluate(spark, naming.sanitize(naming.sanitize("x")), names) == expected


def test_labels(spark):
    variables = {
        "<job.name>": "web shop",
        "host": "h",
        "<a.b>": None,
        "<a-b>": "1",
        "<>": "e",
        "x": "s",
    }
    [labels] = evaluate(spark, naming.labels("x"), [variables], "map<string,string>")
    assert list(labels.items()) == [
        ("", "e"),
        ("a_b", None),
        ("job_name", "web shop"),
        ("os", "h"),
    ]


def test_ticks_and_hour_partitions_ignore_session_time_zone(spark):
    timestamps = [
        timestamp_at(0),
        timestamp_at(-0.000001),
        timestamp_at(3599.5),
        BASE_TIME.replace(year=1969, second=7),
    ]
    assert evaluate(spark, clock.next_tick("x", 3600), timestamps[:3], "timestamp") == [
        timestamp_at(3600),
        timestamp_at(0),
        timestamp_at(3600),
    ]
    assert evaluate(spark, clock.window_start("x", 5), timestamps[3:], "timestamp") == [
        timestamps[3].replace(second=5)
    ]
    expected_hours = [2024010100, 2023123123, 2024010100, 1969010100]
    assert (
        evaluate(spark, clock.hour_partition_value("x"), timestamps, "timestamp")
        == expected_hours
    )
    assert clock.hour_label_at(epoch_seconds_at(-1)) == expected_hours[1]


def test_parse_json_number(spark):
    valid_numbers = {"0": 0.0, "-3.50": -3.5, "2.5E-4": 0.00025, "1e3": 1000.0}
    invalid_numbers = [
        '"42"',
        "NaN",
        "Infinity",
        "01",
        "+1",
        ".5",
        "1.",
        "1d",
        "0x1",
        "1\n",
        "",
        None,
    ]
    actual = evaluate(
        spark, json_text.parse_json_number(col("x")), [*valid_numbers, *invalid_numbers]
    )
    assert actual == [*valid_numbers.values()] + [None] * len(invalid_numbers)


def test_only_well_formed_json_is_parsed(spark):
    malformed = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1},2',
        '{"a":1',
        "{'a':1}",
        "NaN",
        "",
        None,
    ]
    malformed += [
        '{"a":1},"b":2',
        '{"a":1},{"a":2}',
        '{"a":1,"b":NaN}',
        '{"a":1,"b":"\t"}',
        '{"a":1,}',
    ]
    payloads = [' {"a": 1, "_seal": []}\n', '[{"a":1}]', "null", '""', *malformed]
    is_valid = evaluate(spark, json_text.is_json(col("x")), payloads)
    assert is_valid == [True] * 4 + [False] * len(malformed)
    parsed = evaluate(spark, json_text.parse_object(col("x"), "a string"), payloads)
    assert parsed[0]["a"] == "1" and not any(parsed[1:])


def test_json_wrap_preserves_type_and_precision(spark):
    cases = {
        "2.0": "2.0",
        "12345678901234567890.10": "12345678901234567890.10",
        '"42"': '"42"',
        "[1,\n2]": "[1, 2]",
        "n/a": '"n/a"',
        None: "null",
    }
    wrapped = evaluate(spark, json_text.json_wrap("value", col("x")), cases)
    assert wrapped == [f'{{"value":{value}}}' for value in cases.values()]


@few_examples
@given(st.lists(st.lists(st.integers(-(2**40), 2**40), min_size=1), min_size=5))
def test_histogram_statistics_match_numpy(spark, samples):
    rows = [
        (key, timestamp_at(0), *sample)
        for key, values in enumerate(samples)
        for sample in enumerate(values)
    ]
    histogram_df = histogram(
        create_df(spark, rows, "key long, ts timestamp, seq long, value long"), ["key"]
    )
    for values, (_, *actual) in zip(
        samples, collect_sorted_rows(histogram_df), strict=True
    ):
        stddev = np.std(values, ddof=1) if len(values) > 1 else 0
        quantiles = np.quantile(values, list(QUANTILES.values()), method="weibull")
        expected = [
            len(values),
            min(values),
            max(values),
            np.mean(values),
            stddev,
            *quantiles,
        ]
        assert actual == pytest.approx(expected)


def test_label_key_uses_minimal_json_escaping(spark):
    labels = {"": None, "a": 'q"\\/\n\t\x01\x7f é😀\u2028'}
    report_df = create_df(spark, [(labels,)], "metric map<string,string>")
    fields = {name: lit("x") for name in MESSAGE_FIELDS if name != "metric"}
    [(key,)] = collect_sorted_rows(
        report_df.withColumns(fields).select(message_key(lit("metric")))
    )
    assert key == json.dumps(labels, separators=(",", ":"), ensure_ascii=False)


def test_message_serialization_and_keys(spark):
    schema = (
        "cluster string, type string, name string, host string, time_stamp long, "
        "metric map<string,string>, value string"
    )
    labels = {"cluster": "c2", "job_name": "web shop"}
    report_df = create_df(
        spark, [(None, "counter", "app_n", "h}", 1000, labels, '{"count":5}')], schema
    )
    assert report_df.select(message_json(message_prefix(), message_suffix())).first()[
        0
    ] == (
        '{"cluster":null,"type":"counter","name":"app_n","host":"h}","time_stamp":1000,'
        '"metric":{"cluster":"c2","job_name":"web shop"},"value":{"count":5}}'
    )
    expected_keys = {
        "": None,
        "missing": None,
        "metric": json.dumps(labels, separators=(",", ":")),
        "name": "app_n",
        "time_stamp": "1000",
        "job_name": "web shop",
        "cluster": "c2",
        "value": '{"count":5}',
    }
    actual_keys = report_df.select(
        [message_key(lit(key_by)) for key_by in expected_keys]
    ).first()
    assert list(actual_keys) == list(expected_keys.values())
