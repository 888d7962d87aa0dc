"""Line splitting, tokenization, email extraction and record formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    when,
)

# Email address pattern. It must match the entire token, and \w is ASCII-only.
EMAIL_PATTERN = r"\w+([-+.]\w+)*@\w+([-.]\w+)*\.\w+([-.]\w+)*"

# Matches the same tokens without backtracking. EMAIL_PATTERN overflows the JVM stack on a
# token with thousands of dot-separated segments.
LINEAR_EMAIL_PATTERN = r"\w++(?:[-+.]\w++)*+@\w++(?:-\w++)*+\.\w++(?:[-.]\w++)*+"


def split_into_lines(text: Column) -> Column:
    """Split text on LF, stripping one trailing CR from each line. Empty text yields no lines."""
    has_eol = text.endswith("\n") | text.endswith("\r")
    eol_length = when(text.endswith("\r\n"), 2).when(has_eol, 1).otherwise(0)
    normalized = replace(left(text, length(text) - eol_length), lit("\r\n"), lit("\n"))
    return when(text != "", split(normalized, "\n")).otherwise(_empty_string_array())


def split_into_tokens(line: Column) -> Column:
    """Split a line on single spaces, dropping trailing empty tokens.

    An empty line yields one empty token. A null or all-space line yields no tokens.
    """
    trimmed = rtrim(line)
    return when((line == "") | (trimmed != ""), split(trimmed, " ")).otherwise(
        _empty_string_array()
    )


def is_address(token: Column) -> Column:
    """Check whether the entire token is an email address."""
    return token.contains("@") & token.rlike(rf"\A{LINEAR_EMAIL_PATTERN}\z")


def extract_emails(line: Column) -> Column:
    """Extract the tokens that are email addresses, preserving order and duplicates."""
    token_pattern = lit(rf"(?<![^ ]){LINEAR_EMAIL_PATTERN}(?![^ ])")
    matches = regexp_extract_all(line, token_pattern, 0)
    return when(line.contains("@"), matches).otherwise(_empty_string_array())


def format_count_record(word: str = "word", total: str = "total") -> Column:
    """Format a word count as ``(word,total)``."""
    return concat(lit("("), word, lit(","), col(total).cast("string"), lit(")"))


def _empty_string_array() -> Column:
    return array().cast("array<string>")
