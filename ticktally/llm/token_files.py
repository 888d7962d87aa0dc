"""Store a tokenized corpus in files that support random access by document.

The output directory contains the token files in ``data`` and a ``manifest`` table that orders them.
Each document is one Zstandard frame of little-endian token ids, 16-bit if the vocabulary fits and
32-bit otherwise. File metadata records the token width and the document ids.

Every task attempt uses unique file names, and Spark commits the manifest rows of only one attempt,
so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ticktally.llm.arrays import lengths_to_offsets, chunk_by_weight, to_binary
from ticktally.llm.encoding import Encoder
from ticktally.llm.frames import sanitized_text
from ticktally.llm.seekable import FrameReader, FrameWriter
from ticktally.operators.ranges import get_shuffle_partitions
from ticktally.sources.storage import Folder

# A task rolls over to a new file after about this many tokens.
TOKENS_PER_FILE = 1 << 28

# Target number of tokens per record batch when reading.
CHUNK_TOKENS = 1 << 21

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(
            ("part", "number", "least_id", "greatest_id", "tokens"), pa.int64()
        ),
    }
)
_DOC_ID_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    file_tokens: int = TOKENS_PER_FILE,
    level: int = 3,
) -> None:
    """Tokenize each ``text`` and write the token ids to a new directory, by ascending ``doc_id``.

    The path must be accessible to both Spark and PyArrow. Null or empty text encodes to just the
    end token. Null ids sort last. Rows with duplicate ids are all written, ordered by text hash.
    Empty input produces no token files. Other columns are ignored.
    """
    data_uri = f"{Folder(docs.sparkSession, path).uri}/data"
    width = 2 if encoder.largest_id < 1 << 16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        documents = _iter_encoded_documents(encoder.encode(batches), width, file_tokens)
        for file_index, file_docs in groupby(documents, itemgetter(0)):
            name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.zst"
            stats = _write_file(data_uri, name, file_docs, width, level)
            entry = {"file": name, "part": partition_id, "number": file_index, **stats}
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    # Break ties by source partition so large groups of duplicate rows can be split across ranges.
    source_partition = spark_partition_id().alias("origin")
    (
        docs.select(col("doc_id").cast("long"), sanitized_text(), source_partition)
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
        .write.parquet(f"{path}/manifest")
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only ``doc_ids`` without reading or decompressing the others.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus) and the token ``ids``
    as little-endian 32-bit integers. A checksum mismatch in a frame fails the job.
    """
    data_uri = f"{Folder(spark, path).uri}/data"
    requested_ids = None if doc_ids is None else pa.array(sorted(doc_ids), pa.int64())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if requested_ids is None or _may_contain_ids(entry, requested_ids):
                yield from _read_token_batches(
                    data_uri, entry["file"], entry["start"], requested_ids
                )

    # The unpartitioned window is safe because the manifest has only one row per file.
    start = F.sum("tokens").over(Window.orderBy("part", "number")) - col("tokens")
    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{path}/manifest"
    )
    return (
        manifest.withColumn("start", start)
        .repartition(get_shuffle_partitions(manifest))
        .mapInArrow(read_partition, "doc_id long, start long, ids binary")
    )


def _iter_encoded_documents(
    encoded: Iterable[tuple], width: int, file_tokens: int
) -> Iterator[tuple]:
    """Yield the file index, document id and serialized tokens of each document in a partition."""
    batch_offset = 0
    for batch, token_ids, offsets in encoded:
        packed_ids = token_ids.astype(f"<u{width}")
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            yield (batch_offset + start) // file_tokens, doc_id, packed_ids[
                start:end
            ].tobytes()
        batch_offset += len(token_ids)


def _write_file(
    uri: str, name: str, documents: Iterable[tuple], width: int, level: int
) -> dict:
    fs, directory = FileSystem.from_uri(uri)
    fs.create_dir(directory)
    doc_ids, uncompressed_bytes = [], 0
    with fs.open_output_stream(
        f"{directory}/{name}", None, buffer_size=1 << 20
    ) as stream:
        writer = FrameWriter(stream, level)
        for _, doc_id, content in documents:
            writer.add(content)
            doc_ids.append(doc_id)
            uncompressed_bytes += len(content)
        id_records = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in doc_ids], _DOC_ID_DTYPE
        )
        writer.finish(bytes([width]) + id_records.tobytes())
    min_id, max_id = pc.min_max(pa.array(doc_ids, pa.int64())).as_py().values()
    return {
        "least_id": min_id,
        "greatest_id": max_id,
        "tokens": uncompressed_bytes // width,
    }


def _may_contain_ids(entry: dict, requested_ids: pa.Array) -> bool:
    if entry["least_id"] is None:
        return False
    ids = requested_ids.to_numpy()
    return ids.searchsorted(entry["least_id"]) < ids.searchsorted(
        entry["greatest_id"], "right"
    )


def _read_token_batches(
    uri: str, name: str, start: int, requested_ids: pa.Array | None
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{directory}/{name}") as file:
        reader = FrameReader(file)
        width = reader.note[0]
        id_records = np.frombuffer(reader.note, _DOC_ID_DTYPE, offset=1)
        doc_ids = pa.array(
            id_records["doc_id"].copy(), mask=id_records["is_null"].copy()
        )
        lengths = reader.sizes // width
        starts = start + lengths_to_offsets(lengths)
        frame_indices = np.arange(len(lengths))
        if requested_ids is not None:
            frame_indices = np.flatnonzero(pc.is_in(doc_ids, requested_ids))
        for batch_start, batch_end in chunk_by_weight(
            lengths[frame_indices], CHUNK_TOKENS
        ):
            batch_indices = frame_indices[batch_start:batch_end]
            token_ids = np.frombuffer(
                b"".join(map(reader.read, batch_indices.tolist())), f"<u{width}"
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(batch_indices),
                    "start": starts[batch_indices],
                    "ids": to_binary(
                        token_ids.astype("<u4"),
                        lengths_to_offsets(lengths[batch_indices]),
                    ),
                }
            )
