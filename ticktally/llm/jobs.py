"""Jobs that run each corpus operator with production settings on a full table in a data directory.

The jobs return audit rows (classifications, positions and checksums) rather than texts or token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from ticktally.llm.chat import digest_conversations, format_turns
from ticktally.llm.decontamination import find_overlaps
from ticktally.llm.embeddings import Hashing, find_similar_vectors
from ticktally.llm.encoding import Encoder, resolve_tokenizer_path
from ticktally.llm.minhash import SimilarityConfig, find_near_duplicates
from ticktally.llm.packing import tokenize_and_split, pack
from ticktally.llm.secrets import BASE_RULES, find_secrets
from ticktally.llm.sharding import assign_shards
from ticktally.llm.token_files import read_token_files, write_token_files
from ticktally.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from ticktally.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from ticktally.sources.storage import resolve_output_dir

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

NUM_SHARDS = 24

# One in NUM_FOLDS documents is held out from training.
NUM_FOLDS = 5


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full Parquet table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def format_and_audit(turns: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write formatted turns to ``output_dir/segments`` and summarize each written conversation."""
    spark = turns.sparkSession
    path = f"{resolve_output_dir(spark, output_dir)}/segments"
    format_turns(turns).write.parquet(path, compression="zstd")
    return digest_conversations(spark.read.parquet(path))


def formatted_chats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``format_and_audit`` on the ``conversations`` table."""
    return format_and_audit(corpus_table(spark, data_dir, "conversations"), output_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    docs = corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, with the matching rule or terms."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(pages, URL_RULES).drop("url")
    return classified.withColumn("terms", array_join("terms", ","))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, adding an ``ids_crc32`` checksum."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_and_split(
        docs, Encoder(docs.sparkSession, tokenizer_path, end_id=1)
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = corpus_table(spark, data_dir, "documents")
    return pack(training_pieces(docs, tokenizer_dir).drop("ids"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of nearly equal byte size.

    ``grown_shard`` is null because adding a shard may move any row when balancing by bytes.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", checksum)
    shard_exprs = ["'bytes' as law", "shard", "slot", "int(null) as grown_shard"]
    return assign_shards(docs, NUM_SHARDS).selectExpr(
        "doc_id", "size", "text_crc32", *shard_exprs
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base rule, a digest of those matches, and all spans."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(docs).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            _format_structs(filter_by_kind(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs("secrets", "kind", "start", "end").alias("spans"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding held-out documents."""
    labels = corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and holdout flag."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        _format_structs("spans", "start", "end").alias("spans"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files to ``output_dir``, then read back and summarize each."""
    encoder = Encoder(
        spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    path = resolve_output_dir(spark, output_dir)
    write_token_files(corpus_table(spark, data_dir, "documents"), encoder, path)
    return read_token_files(spark, path).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 as n_tokens",
        "crc32(ids) as ids_crc32",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by ``benchmark`` passages, with the matching items and spans."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_overlaps(docs, corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("overlaps") > 0).alias("contaminated"),
        size("overlaps").cast("long").alias("n_overlaps"),
        _format_structs("overlaps", "item_id", "start", "end", "edits").alias(
            "overlaps"
        ),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and cluster within its label, at cosine similarity >= 0.93."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return find_similar_vectors(vectors, Hashing().sized_for(vectors.count()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def _format_structs(structs: Column | str, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string, joining ``fields`` with colons."""
    formatted = transform(
        structs, lambda struct: concat_ws(":", *(struct[name] for name in fields))
    )
    return array_join(formatted, ",")
