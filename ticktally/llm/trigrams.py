"""An inverted trigram index for finding the texts that a regular expression could match.

Following Cox's "Regular Expression Matching with a Trigram Index" (2012), a pattern is compiled to a
Boolean trigram query that every matching text satisfies. Postings are bitmaps over blocks of 64 ids,
so intersection is a bitwise operation and common trigrams do not become hot keys. The index is
case-insensitive, which can only add false positives.

A single scan only needs to index the trigrams in its patterns. A full index can be persisted and
reused for future patterns.
"""

import operator
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    shiftright,
    struct,
    when,
    zeroifnull,
)

# A subpattern is expanded into exact strings only if it matches at most this many.
MAX_EXACT_STRINGS = 16

# Trigrams are extracted in chunks of this many characters, regardless of text length.
TEXT_CHUNK_SIZE = 8192

# Syntax that Python and the JVM parse differently: \v and character class intersections or unions.
_JVM_ONLY_SYNTAX = re.compile(r"\\v|&&|\[(?:\\.|[^\]\\])*\[")

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR of trigrams and subqueries."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        nested = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*nested)

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of matching ids in a block, given its trigram-to-bitmap map."""
        bitmaps = [
            (
                zeroifnull(postings[part])
                if isinstance(part, str)
                else part.bitmap(postings)
            )
            for part in self.parts
        ]
        return reduce(
            Column.bitwiseAND if self.needs_all else Column.bitwiseOR, bitmaps
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if none can be derived."""
    if _JVM_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def id_block() -> Column:
    """Return the block number of ``doc_id``. Rows with duplicate or null ids share postings."""
    return shiftright(_doc_id_or_zero(), 6).alias("block")


def id_bit() -> Column:
    """Return the bitmask of ``doc_id`` within its block."""
    return call_function(
        "shiftleft", lit(1).cast("long"), _doc_id_or_zero().bitwiseAND(63).cast("int")
    )


def build_index(docs: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """Build an ``ids`` bitmap of the documents containing each ``trigram``, per ``block``.

    If ``trigrams`` is omitted, index all ASCII trigrams, which are the only ones queries can use.
    """
    lowercased = docs.select(
        id_block(), id_bit().alias("bit"), lower("text").alias("folded")
    )
    if trigrams is None:
        chunks = _extract_captures(
            f"(?s)(?=(.{{3,{TEXT_CHUNK_SIZE + 2}}})).{{1,{TEXT_CHUNK_SIZE}}}"
        )
        lowercased = lowercased.withColumn("folded", explode_outer(chunks))
        text_trigrams = array_distinct(_extract_captures(r"(?=(\p{ASCII}{3}))"))
    else:
        text_trigrams = array(
            *(
                when(col("folded").contains(trigram), trigram)
                for trigram in sorted(trigrams)
            )
        )
    return (
        lowercased.select("block", "bit", explode(text_trigrams).alias("trigram"))
        .filter("trigram is not null")
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("ids"))
    )


def write_index(docs: DataFrame, path: str) -> None:
    """Write the full index to a new directory. Files are sorted by trigram for data skipping."""
    build_index(docs).sortWithinPartitions("trigram", "block").write.parquet(path)


def get_query_trigrams(queries: Iterable[Query]) -> list[str]:
    """Return the sorted, distinct trigrams referenced by ``queries``."""
    return sorted(set().union(*(query.trigrams() for query in queries)))


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with one candidate bitmap column per query."""
    filtered_index = index.filter(
        col("trigram").isin(get_query_trigrams(queries.values()))
    )
    postings = map_from_entries(collect_list(struct("trigram", "ids"))).alias(
        "postings"
    )
    bitmaps = [
        query.bitmap(col("postings")).alias(name) for name, query in queries.items()
    ]
    candidates = filtered_index.groupBy("block").agg(postings).select("block", *bitmaps)
    return candidates.filter(reduce(operator.or_, [col(name) != 0 for name in queries]))


def _extract_captures(pattern: str) -> Column:
    """Extract all group 1 captures from ``folded``. Captures inside a lookahead may overlap."""
    return regexp_extract_all("folded", lit(pattern), 1)


def _doc_id_or_zero() -> Column:
    return zeroifnull(col("doc_id").cast("long"))


def _and_query(parts: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _or_query(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Build an AND query by expanding runs of simple nodes and recursing into the other nodes."""
    parts, run = [], {""}
    for node in nodes:
        strings = _enumerate_matches(node)
        if extended := _cross_concat(run, strings):
            run = extended
        else:
            parts += [
                _alternatives_query(run),
                MATCH_ALL if strings else _inner_query(*node),
            ]
            run = strings or {""}
    return _and_query([*parts, _alternatives_query(run)])


def _inner_query(opcode, operand) -> Query:
    if opcode is syntax.BRANCH:
        return _or_query(map(_sequence_query, operand[1]))
    if opcode is syntax.SUBPATTERN or opcode in _REPEAT_OPCODES and operand[0] > 0:
        return _sequence_query(operand[-1])
    return MATCH_ALL


def _alternatives_query(strings: set[str]) -> Query:
    trigram_sets = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    }
    return _or_query(
        _and_query(trigrams)
        for trigrams in trigram_sets
        if not any(other < trigrams for other in trigram_sets)
    )


def _enumerate_matches(node: tuple) -> set[str] | None:
    """Return all strings a node can match, lowercased, or None if too many or non-ASCII."""
    opcode, operand = node
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if operand < 128 else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        alternatives = [operand[-1]]
    elif opcode is syntax.BRANCH:
        alternatives = operand[1]
    elif opcode is syntax.IN:
        alternatives = [[member] for member in operand]
    elif opcode in _REPEAT_OPCODES and operand[1] <= MAX_EXACT_STRINGS:
        alternatives = [
            list(operand[2]) * repeats for repeats in range(operand[0], operand[1] + 1)
        ]
    else:
        return None
    expansions = [
        reduce(_cross_concat, map(_enumerate_matches, nodes), {""})
        for nodes in alternatives
    ]
    return None if None in expansions else _cross_concat({""}, set().union(*expansions))


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads and tails and len(heads) * len(tails) <= MAX_EXACT_STRINGS:
        return {head + tail for head in heads for tail in tails}
    return None
