import re
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    get_physical_plan,
    read_table_rows,
)
from tests.support import assert_rows, collect_sorted_rows
from ticktally.llm import jobs
from ticktally.llm.secrets import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from ticktally.llm.trigrams import (
    MATCH_ALL,
    TEXT_CHUNK_SIZE,
    Query,
    build_index,
    build_trigram_query,
    search_index,
    write_index,
)

# All credentials in this file are fake test data.
HEX = "0123456789abcdef"
TEXTS = [
    f'🙂é Api_Key" :  \'{HEX}{HEX}\' and AKIA{"Z" * 14}, AKIA{"Z" * 13}',
    f"{HEX}\ufeff {HEX[1:]} {HEX.upper()} {HEX}",
    "token=secret = abcdefghijklmnop, PASSWD:abcdefghijkl passwd:abcdefghijk",
    "to\u212aen=abcdefghijklmnop tok oke ken",
    "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY----- end",
    f"ghp_{'x' * 36} xoxb-{'9' * 10} sk_live_{'x' * 24} AIza{'x' * 35}",
    f"eyJ{'x' * 10}.eyJ{'y' * 10}.{'z' * 10} ftp://nobody:nothing@host.test/",
    f"é {HEX} " * 20_000,
]
ROWS = [
    *enumerate(TEXTS),
    (0, TEXTS[2]),
    *((doc_id, TEXTS[0]) for doc_id in (None, -65, 63)),
    *EDGE_CASE_DOCS,
]

# (kind, pattern, capture group to length-check, minimum length of that group)
REFERENCE_RULES = [
    (DEFAULT_RULES[0].kind, DEFAULT_RULES[0].pattern, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
    *((rule.kind, rule.pattern, 0, 1) for rule in DEFAULT_RULES[3:]),
]


def find_secrets_brute_force(text: str | None, rules=REFERENCE_RULES) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def matches_query(text: str, query: Query | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


def test_sample_documents_match_full_scan_without_python_udfs(spark, test_data):
    data_dir, expected = test_data / "sf0.01", []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        base_spans = find_secrets_brute_force(text, REFERENCE_RULES[:3])
        counts = [
            sum(span[0] == rule[0] for span in base_spans)
            for rule in REFERENCE_RULES[:3]
        ]
        digest = sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, format_spans(find_secrets_brute_force(text)))
        )
    result = jobs.secret_spans(spark, str(data_dir))
    assert_rows(result, expected)
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_edge_case_rows_match_full_scan(spark):
    result_rows = find_secrets(
        create_documents_df(spark, ROWS, "block", "bit", "rule_0", "secrets")
    ).collect()
    assert len(result_rows) == len(ROWS)
    for row in result_rows:
        assert (row.block, format_spans(row.secrets)) == (
            "mine",
            format_spans(find_secrets_brute_force(row.text)),
        )
    assert {span.kind for row in result_rows for span in row.secrets} == {
        rule.kind for rule in DEFAULT_RULES
    }


def test_redaction_replaces_exactly_the_matched_spans(spark):
    def redact_brute_force(text: str | None) -> str | None:
        secret_positions = {
            pos
            for _, start, end in find_secrets_brute_force(text)
            for pos in range(start, end)
        }
        replacements = {
            pos: "" if pos - 1 in secret_positions else "#" for pos in secret_positions
        }
        return text and "".join(
            replacements.get(pos, char) for pos, char in enumerate(text)
        )

    result = redact_secrets(create_documents_df(spark, ROWS, "secrets"), marker="#")
    assert_rows(
        result, [(doc_id, redact_brute_force(text), "mine") for doc_id, text in ROWS]
    )


def test_handles_empty_input_empty_rules_and_rules_without_trigrams(spark):
    assert find_secrets(create_documents_df(spark, [])).isEmpty()
    docs_df = create_documents_df(spark, [(1, "pin ÜBER")])
    assert find_secrets(docs_df, []).first().secrets == []
    rules = [SecretRule("loud", r"\p{Lu}+")]
    assert format_spans(find_secrets(docs_df, rules).first().secrets) == "loud:4:8"


def test_index_search_returns_only_documents_with_required_trigrams(spark):
    docs_df = create_documents_df(
        spark, [(0, "abc"), (1, "xABCD"), (2, "bcd abc"), (3, "xyz"), (64, "bcd")]
    )
    query = build_trigram_query("abcd|xyz")
    index_df = build_index(docs_df, query.trigrams())
    assert collect_sorted_rows(search_index(index_df, {"ids": query})) == [(0, 0b1110)]


def test_stored_index_supports_rules_added_later(spark, tmp_path):
    # Place the ticket ID before, across and after the boundary between two text chunks.
    rows = [
        *ROWS,
        *(
            (70 + offset, "🙂" * (TEXT_CHUNK_SIZE - offset) + "Tkt-42")
            for offset in range(7)
        ),
    ]
    docs_df = create_documents_df(spark, rows)
    path = str(tmp_path / "index")
    write_index(docs_df, path)
    index_df = spark.read.parquet(path)
    new_rule = ("ticket", r"Tkt-\d+", 0, 1)
    result_rows = find_secrets(
        docs_df, [*DEFAULT_RULES, SecretRule(*new_rule)], index_df
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert format_spans(row.secrets) == format_spans(
            find_secrets_brute_force(row.text, [*REFERENCE_RULES, new_rule])
        )
    assert "In(trigram" in get_physical_plan(
        search_index(index_df, {"ids": build_trigram_query("Tkt-")})
    )


@pytest.mark.parametrize(
    "pattern, trigrams",
    [
        ("AKIA[A-Z0-9]+", {"aki", "kia"}),
        ("ab_?c", {"abc", "ab_", "b_c"}),
        (r"(abc\d+|xy[zw])+q", {"abc", "xyz", "xyw"}),
    ],
)
def test_extracts_required_trigrams(pattern, trigrams):
    assert build_trigram_query(pattern).trigrams() == trigrams


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]+", "abc|d", "(abc)*d", "a[^bc]d", "[a[b]c]de", r"\Qabc"]
)
def test_rules_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "B", "ab", "abc", "[bc]", "[^a]", ".", "é"]),
    lambda children: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "({}|{})", "({})?{}", "{}({})+", "({})*{}", "({}){{2,3}}{}"]
        ),
        children,
        children,
    ),
    max_leaves=6,
)


@given(REGEX_STRATEGY, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(pattern, alphabet="aBbcé")),
        build_trigram_query(pattern),
    )
