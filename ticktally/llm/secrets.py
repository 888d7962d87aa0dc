"""Finding and redacting credentials. All work on rows is done by SQL functions.

A trigram index picks each rule's candidates, and only those meet its regular expression. A rule
that needs no particular trigram is tried on every text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_add,
    when,
    zip_with,
)

from ticktally.llm import trigrams
from ticktally.llm.frames import nest_columns, broadcast_if_small, unnest_columns
from ticktally.sources.storage import materialize

REDACTION_MARKER = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<start:long,rank:int,end:long,kind:string>>"


@dataclass(frozen=True)
class SecretRule:
    """A secret is a whole match of ``pattern`` in which ``group`` has ``shortest`` characters.

    Matches are the leftmost that do not overlap, and those that fail the length are dropped
    afterwards. The pattern is in Java's syntax and must not match an empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


# Generic shapes: an assignment to a telling name, a cloud access key, and a long hexadecimal run.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Published formats of keys and tokens, and a password inside a URL.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{10,}+\.eyJ[\w-]{10,}+\.[\w-]{10,}"),
    SecretRule("url_login", r"(?<=://)[^\s/:@]{1,64}+:[^\s/@]{1,128}+(?=@)"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add to each row the ``secrets`` in its ``text``: ``kind``, ``start`` and exclusive ``end``.

    Places are in code points. Secrets are listed by start and then in the order of the rules, and
    those of different rules may overlap. A null or empty text has none. Each row is verified on its
    own text, also if its ``doc_id`` is repeated or null. A column named ``secrets`` is replaced.

    ``index`` is what ``trigrams.write_index`` stored for these very texts. Without it, they are
    first indexed for just these rules.
    """
    return unnest_columns(_scan_documents(docs, rules, index), "secrets")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = REDACTION_MARKER,
    index: DataFrame | None = None,
) -> DataFrame:
    """All rows, with each stretch of ``text`` that ``find_secrets`` covers replaced by ``marker``.

    Other texts, null ones too, and all other columns stay as they are.
    """
    text = col("row.text")
    secrets = col("secrets")
    clean = when(size(secrets) > 0, _redact_spans(text, secrets, marker)).otherwise(
        text
    )
    rows = _scan_documents(docs, rules, index)
    return unnest_columns(rows.withColumn("row", col("row").withField("text", clean)))


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    named = {
        f"rule_{rank}": trigrams.build_trigram_query(rule.pattern)
        for rank, rule in enumerate(rules)
    }
    queries = {
        name: query for name, query in named.items() if query != trigrams.MATCH_ALL
    }
    rows = nest_columns(
        docs, text=col("text"), block=trigrams.id_block(), bit=trigrams.id_bit()
    )
    if queries:
        if index is None:
            index = trigrams.build_index(
                docs, trigrams.get_query_trigrams(queries.values())
            )
        candidates = materialize(trigrams.search_index(index, queries))
        rows = rows.join(broadcast_if_small(candidates), "block", "left")

    nothing = array().cast(_SPANS_SCHEMA)
    found = [nothing]
    for rank, (name, rule) in enumerate(zip(named, rules)):
        has_match = col("text").rlike(rule.pattern)
        if name in queries:
            has_match = when(col(name).bitwiseAND(col("bit")) != 0, has_match)
        found.append(
            when(has_match, _find_match_spans(col("text"), rule, rank)).otherwise(
                nothing
            )
        )
    secrets = transform(
        sort_array(concat(*found)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return rows.select("row", secrets.alias("secrets"))


def _find_match_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """A match ends at the summed lengths of all matches so far and of the gaps before them."""

    def lengths(strings: Column) -> Column:
        return transform(strings, lambda string: length(string).cast("long"))

    def located(sizes: Column) -> Column:
        ends = _prefix_sums(
            zip_with(lengths(split(text, rule.pattern)), sizes, try_add)
        )
        checked = lengths(regexp_extract_all(text, lit(rule.pattern), rule.group))
        return arrays_zip(sizes, ends, checked).cast(
            "array<struct<size:long,end:long,n:long>>"
        )

    matches = _let(lengths(regexp_extract_all(text, lit(rule.pattern), 0)), located)
    return transform(
        F.filter(matches, lambda match: match["n"] >= rule.shortest),
        lambda match: struct(
            match["end"] - match["size"], lit(rank), match["end"], lit(rule.kind)
        ),
    ).cast(_SPANS_SCHEMA)


def _prefix_sums(numbers: Column) -> Column:
    """Prefix sums by doubling the reach, as appending to an array would take quadratic time."""

    def widen(sums: Column, power: Column) -> Column:
        reach = call_function("shiftleft", lit(1), power)
        zero = lit(0)
        return transform(
            sums, lambda own, at: own + coalesce(get(sums, at - reach), zero)
        )

    def summed(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values)).cast("int")), values, widen
        )

    return _let(numbers, summed)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """With starts and ends sorted apart, what no span covers lies from an end to the next start."""
    froms = array_prepend(sort_array(spans["end"]), 0)
    untils = array_append(spans["start"], length(text).cast("long"))
    starts_and_lengths = zip_with(
        froms, untils, lambda start, end: array(start, end - start)
    )
    gaps = F.filter(
        starts_and_lengths.cast("array<array<int>>"),
        lambda gap, at: (gap[1] > 0) | (at == 0) | (at == size(spans)),
    )

    def pieces(points: Column) -> Column:
        # In UTF-32 a place is found without reading up to it. The decoder takes off one byte order
        # mark, so each piece is given one.
        mark = lit("\ufeff".encode("utf-32-be"))
        return transform(
            gaps,
            lambda gap: decode(
                concat(mark, substring(points, 4 * gap[0] + 1, 4 * gap[1])), "UTF-32"
            ),
        )

    return array_join(_let(encode(make_valid_utf8(text), "UTF-32"), pieces), marker)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return transform(array(value), use)[0]
