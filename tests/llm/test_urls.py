import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import get_physical_plan, read_table_rows, with_extra_columns
from tests.support import assert_rows, create_df
from ticktally.llm import jobs
from ticktally.llm.urls import UrlRule, Vocabulary, _count_terms, classify_urls

# All URLs in this file are fake test data.
PAGES_SCHEMA = "page_id long, url string"


def assert_url_verdicts(spark, cases: dict, *columns: str, **options) -> None:
    pages_df = create_df(spark, list(enumerate(cases)), PAGES_SCHEMA)
    expected = [(page_id, *values) for page_id, values in enumerate(cases.values())]
    assert_rows(
        classify_urls(pages_df, **options).select("page_id", *columns), expected
    )


def test_sample_pages_use_longest_matching_rule_without_shuffle(spark, test_data):
    data_dir = test_data / "sf0.1"
    result = jobs.url_verdicts(spark, str(data_dir))
    rows_by_page_id = {row.page_id: row for row in result.collect()}
    for page_id, url in read_table_rows(data_dir, "pages", "page_id", "url"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            rule
            for rule in jobs.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        rule, row = max(
            matching_rules, key=lambda r: len(r.name), default=None
        ), rows_by_page_id.pop(page_id)
        assert (row.host, row.path, row.rule) == (
            host.lower(),
            path,
            rule and rule.name,
        )
        assert not rule or row.verdict == rule.verdict
    assert not rows_by_page_id
    assert "Exchange" not in get_physical_plan(
        result
    ) and "html" not in get_physical_plan(result)


def test_parses_host_and_path_and_matches_rules(spark):
    cases = {
        "HTTP://M.EXAMPLE.org/es/A?b/c": (
            "m.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/EN/1#x": ("example.org", "/EN/1", "org/", "allow"),
        "http://example.org/xxx": ("example.org", "/xxx", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        "http://É.test/"
        + "a" * 200_000: ("É.test", "/" + "a" * 200_000, None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert_url_verdicts(
        spark, cases, "host", "path", "rule", "verdict", rules=jobs.URL_RULES
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://XXX.test/xxx1": ("block", 2, 0),
        "http://a.test/%78xx": ("block", 1, 0),
        "http://essex.test/adults/alphabet": ("allow", 0, 0),
        "http://casino.test/casino/casino": ("allow", 0, 1),
        "http://casino.test/?bonus=1": ("block", 0, 2),
        "http://a.test/free-hot-soup": ("allow", 0, 2),
    }
    assert_url_verdicts(spark, cases, "verdict", "strict_hits", "soft_hits")
    assert_url_verdicts(
        spark, {"http://xxx.test": ("allow",)}, "verdict", vocabulary=Vocabulary((), {})
    )


@given(st.text("ab-1", max_size=12))
def test_overlapping_term_counts_match_regex_reference(url):
    vocabulary = Vocabulary(["aa", "a-a"], {"a": 1.0, "ab": 0.5, "b-a": 2.0})

    def count_matches(term: str) -> int:
        return len(re.findall(f"(?<![ab])(?={term}(?![ab]))", url))

    soft_weights = [
        weight for term, weight in vocabulary.soft.items() if count_matches(term)
    ]
    expected = (
        sum(map(count_matches, vocabulary.strict)),
        len(soft_weights),
        sum(soft_weights),
    )
    assert _count_terms(url, vocabulary.automaton())[:3] == expected


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    pages_df = with_extra_columns(
        create_df(spark, [(None, "x://h/p")] * 2, PAGES_SCHEMA),
        "hits",
        "row",
        "verdict",
    )
    result = classify_urls(pages_df).select("page_id", "hits", "row", "verdict")
    assert_rows(result, [(None, "mine", "mine", "allow")] * 2)
    assert classify_urls(create_df(spark, [], PAGES_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "org")
