"""Classify URLs using host and path rules and a weighted vocabulary.

An Aho-Corasick automaton matches all vocabulary terms in a single pass over each URL. Rows are
classified independently, so there is no shuffle and only the ``url`` column is read.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
    when,
)

from ticktally.llm.frames import nest_columns, unnest_columns

ALLOW, BLOCK = "allow", "block"

# Terms that unambiguously indicate adult, gambling or scam sites.
STRICT_TERMS = (
    "camgirl",
    "hentai",
    "porn",
    "porno",
    "pornography",
    "sexcam",
    "warez",
    "xxx",
)

# Terms that are common on such sites but also have benign uses, weighted by signal strength.
SOFT_TERMS = {
    "adult": 1.0,
    "bet": 0.5,
    "betting": 1.0,
    "bonus": 0.5,
    "casino": 1.5,
    "cheap": 0.5,
    "crack": 1.0,
    "dating": 1.0,
    "erotic": 1.5,
    "escort": 1.5,
    "free": 0.5,
    "gambling": 1.0,
    "girls": 0.5,
    "hot": 0.5,
    "jackpot": 1.0,
    "keygen": 1.5,
    "naked": 1.0,
    "nude": 1.5,
    "pills": 1.5,
    "poker": 1.0,
    "sex": 1.5,
    "slots": 1.0,
    "torrent": 1.0,
    "viagra": 1.5,
    "webcam": 1.0,
}

_HITS_SCHEMA = (
    "struct<strict_hits:int,soft_hits:int,soft_weight:double,terms:array<string>>"
)
_RESULT_COLUMNS = (
    "host",
    "path",
    "rule",
    "verdict",
    "strict_hits",
    "soft_hits",
    "soft_weight",
    "terms",
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        rule_host = self.host.lower()
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class Vocabulary:
    """Blocks on any strict term, or on at least ``least_terms`` soft terms reaching ``least_weight``."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    least_terms: int = 2
    least_weight: float = 2.0

    def automaton(self) -> ahocorasick.Automaton:
        """Build an automaton that yields ``(term, weight)`` matches. Strict terms have weight None."""
        automaton = ahocorasick.Automaton()
        for term, weight in [
            *self.soft.items(),
            *((term, None) for term in self.strict),
        ]:
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()
        return automaton

    def blocks(self, hits: Column) -> Column:
        has_min_terms = hits["soft_hits"] >= self.least_terms
        return (hits["strict_hits"] > 0) | has_min_terms & (
            hits["soft_weight"] >= self.least_weight
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``verdict`` and term hits of each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path continues to ``?`` or ``#``. The longest matching rule applies, with ties
    broken by list order. If none matches, ``rule`` is null and the vocabulary sets the verdict.

    Terms match case-insensitively anywhere in the percent-decoded URL, unless adjacent to a letter.
    ``strict_hits`` counts occurrences, ``soft_hits`` and ``soft_weight`` cover distinct terms, and
    ``terms`` lists the matched terms of both kinds.

    Null URLs and those without ``://`` get an empty host and path. Null URLs are allowed. Duplicate
    rows and null ids are preserved. Existing columns with the output names are overwritten.
    """
    url = make_valid_utf8(coalesce("url", lit("")))
    url_pattern = "://([^/?#]*+)([^?#]*+)"
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows = nest_columns(
        pages,
        host=translate(regexp_extract(url, url_pattern, 1), letters, letters.lower()),
        path=regexp_extract(url, url_pattern, 2),
        hits=_match_terms(url, vocabulary),
    )
    rule_matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    term_verdict = when(vocabulary.blocks(col("hits")), BLOCK).otherwise(ALLOW)
    verdict = coalesce(best_match[1], term_verdict).alias("verdict")
    return unnest_columns(
        rows.select("*", "hits.*", best_match[0].alias("rule"), verdict),
        *_RESULT_COLUMNS,
    )


def _match_terms(url: Column, vocabulary: Vocabulary) -> Column:
    def count_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = vocabulary.automaton()
        field_types = (pa.int32(), pa.int32(), pa.float64(), pa.list_(pa.string()))
        result_type = pa.struct(zip(_RESULT_COLUMNS[-len(field_types) :], field_types))
        for urls in batches:
            yield pa.array(
                [_count_terms(url, automaton) for url in urls.to_pylist()], result_type
            )

    return arrow_udf(count_hits, _HITS_SCHEMA)(url)


def _count_terms(url: str, automaton: ahocorasick.Automaton) -> tuple:
    text = f" {unquote(url).lower()} "
    matches = [
        (term, weight)
        for end_index, (term, weight) in (
            automaton.iter(text) if len(automaton) else ()
        )
        if not text[end_index - len(term)].isalpha()
        and not text[end_index + 1].isalpha()
    ]
    soft_weights = {term: weight for term, weight in matches if weight is not None}
    strict_hits = sum(weight is None for _, weight in matches)
    return (
        strict_hits,
        len(soft_weights),
        sum(soft_weights.values()),
        sorted({term for term, _ in matches}),
    )
