"""Small synthetic corpora for the tests."""

import random
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    syllables = [
        consonant + vowel
        for consonant in "bdfglmnprst"
        for vowel in ("a", "e", "i", "o", "ü")
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


# Null, empty, blank and very long texts, a duplicate row, a duplicate text, and null ids.
EDGE_CASE_DOCS = [
    (-3, None),
    (-2, ""),
    (-1, " \t\n"),
    (901, "\ufeffÉté ΟΔΟΣ İ 数据 🙂\x00 e\u0301\u00a0x <|endoftext|>"),
    (902, generate_text(60_000, 902)),
    (903, generate_text(30, 903)),
    (903, generate_text(30, 903)),
    (904, generate_text(30, 903)),
    (None, generate_text(30, 903)),
    (None, None),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame, adding ``extra_columns`` to test column name collisions."""
    return with_extra_columns(create_df(spark, rows, DOCS_SCHEMA), *extra_columns)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in names))


def read_table_rows(sf_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(sf_dir / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def compute_reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
