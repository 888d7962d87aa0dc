"""Split text into lines and tokens. All operators support batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    size,
)

from ticktally.functions.text import extract_emails, split_into_lines, split_into_tokens


def split_lines(texts_df: DataFrame, text_col: str = "body") -> DataFrame:
    """Explode ``text_col`` into 0-based ``line_no`` and ``line``, dropping the original column."""
    lines = posexplode(split_into_lines(col(text_col))).alias("line_no", "line")
    return texts_df.select("*", lines).drop(text_col)


def tokenize(lines_df: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Replace ``line`` with one row per token: 0-based ``pos``, ``word`` and a weight ``n`` of 1.

    With ``keep_blank``, a line without tokens yields one row with a null word and weight 0, so that
    lines and tokens can be counted in the same pass.
    """
    explode = posexplode_outer if keep_blank else posexplode
    weight = col("word").isNotNull() if keep_blank else lit(1)
    tokens_df = lines_df.select(
        "*", explode(split_into_tokens(col("line"))).alias("pos", "word")
    )
    return tokens_df.drop("line").withColumn("n", weight.cast("long"))


def line_count() -> Column:
    """Return an aggregate that counts the source lines of ``tokenize(..., keep_blank=True)``."""
    return expr("count_if(coalesce(pos, 0) = 0)")


def extract_email_tokens(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with one row of ``word`` and ``n`` per token that is an email address."""
    emails = F.explode(extract_emails(col("line"))).alias("word")
    return lines_df.select("*", emails, lit(1).cast("long").alias("n")).drop("line")


def extract_addresses_and_reject_counts(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with its email ``addresses`` and its count of ``rejected`` tokens."""
    line = col("line")
    return (
        lines_df.withColumn("addresses", extract_emails(line))
        .withColumn(
            "rejected", (size(split_into_tokens(line)) - size("addresses")).cast("long")
        )
        .drop("line")
    )


def split_valid(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows where ``condition`` is true and rows where it is false or null."""
    is_valid = condition.eqNullSafe(True)
    return df.filter(is_valid), df.filter(~is_valid)


def key_by(df: DataFrame, keys: Sequence[str], num_shards: int) -> DataFrame:
    """Add a ``shard`` column by hashing ``keys``.

    Partitioning the output by shard colocates equal keys in one directory. This needs no shuffle,
    so a hot key stays distributed across all tasks.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    return df.withColumn("shard", pmod(F.hash(*keys), num_shards))
