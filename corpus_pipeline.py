"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage consumes the previous stage's output. Results are checkpointed to Parquet and read back,
so completed stages are never recomputed, even if executors are lost later.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ticktally.llm.decontamination import drop_contaminated
from ticktally.llm.jobs import corpus_table, toxicity_model, training_pieces
from ticktally.llm.minhash import drop_near_duplicates
from ticktally.llm.packing import pack
from ticktally.llm.secrets import REDACTION_MARKER, redact_secrets
from ticktally.llm.toxicity import drop_toxic_documents
from ticktally.session import build_session
from ticktally.sources.storage import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic_documents(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the lowest id."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` passage."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update ``n_chars``. No rows are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    is_redacted = col("text").contains(REDACTION_MARKER)
    return redacted_df.withColumn(
        "n_chars", when(is_redacted, text_length).otherwise(col("n_chars"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, ``sequence_id`` and ``offset``."""
    return pack(training_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to a new ``<output_dir>/<stage>`` directory."""
    base_dir = resolve_output_dir(spark, output_dir)
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
