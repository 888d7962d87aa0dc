import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows, collect_sorted_rows
from ticktally.llm import encoding, jobs
from ticktally.llm.encoding import (
    Encoder,
    _encode_by_word,
    _create_encoder_state,
    resolve_tokenizer_path,
)
from ticktally.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from ticktally.llm.token_files import read_token_files, write_token_files

VOCABULARY_FILE = "byte_bpe_50k.json"


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def compute_expected_token_ids(text: str | None, end_id: int = 2) -> np.ndarray:
    token_ids = (
        tokenizer(VOCABULARY_FILE).encode(text or "", add_special_tokens=False).ids
    )
    return np.array([*token_ids, end_id], "<u4")


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Encoder(spark, resolve_tokenizer_path(VOCABULARY_FILE), end_id=2)


def test_sample_documents_are_read_back_in_order(spark, test_data):
    data_dir = test_data / "sf0.01"
    expected = []
    offset = 0
    for doc_id, text in sorted(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    ):
        token_ids = compute_expected_token_ids(text)
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows(jobs.stored_tokens(spark, str(data_dir)), expected)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_across_files_with_16_and_32_bit_ids(
    spark, tmp_path, end_id
):
    rows = [
        *EDGE_CASE_DOCS,
        *((doc_id, generate_text(40, doc_id)) for doc_id in range(50)),
    ]
    path = str(tmp_path / "a b")
    encoder = Encoder(spark, resolve_tokenizer_path(VOCABULARY_FILE), end_id)
    write_token_files(
        create_documents_df(spark, rows, "ids", "start"),
        encoder,
        path,
        file_tokens=1000,
    )
    assert len(list((tmp_path / "a b" / "data").iterdir())) > 3
    tokens_df = read_token_files(spark, path)
    offsets, doc_ids, token_buffers = zip(
        *collect_sorted_rows(tokens_df.select("start", "doc_id", "ids"))
    )
    assert list(doc_ids) == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert (
        list(offsets)
        == np.cumsum([0, *(len(buffer) // 4 for buffer in token_buffers[:-1])]).tolist()
    )
    assert set(zip(doc_ids, token_buffers)) == {
        (doc_id, compute_expected_token_ids(text, end_id).tobytes())
        for doc_id, text in rows
    }


def test_duplicate_rows_are_written_by_multiple_tasks(
    spark, tmp_path, encoder, request
):
    request.getfixturevalue("settings")(
        {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    docs_df = spark.range(2000, numPartitions=8).selectExpr(
        "7 as doc_id", "'ba be' as text"
    )
    write_token_files(docs_df, encoder, str(tmp_path))
    assert len(list((tmp_path / "data").iterdir())) > 2
    token_ids = compute_expected_token_ids("ba be")
    expected = [(7, i * len(token_ids), token_ids.tobytes()) for i in range(2000)]
    assert_rows(read_token_files(spark, str(tmp_path)), expected)


def test_reads_only_listed_files_and_requested_frames(spark, tmp_path, encoder):
    rows = [(doc_id, generate_text(200, doc_id)) for doc_id in range(5)]
    path = str(tmp_path)
    write_token_files(create_documents_df(spark, rows), encoder, path)
    (data_file,) = (tmp_path / "data").iterdir()
    content = bytearray(data_file.read_bytes())
    reader = zstandard.ZstdDecompressor().stream_reader(
        bytes(content), read_across_frames=True
    )
    assert reader.read() == b"".join(
        compute_expected_token_ids(text).astype("<u2").tobytes() for _, text in rows
    )

    # Deliberately corrupt a byte in the first document and add an orphan file from a failed task.
    content[100] ^= 0xFF
    data_file.write_bytes(content)
    (tmp_path / "data" / "tokens-000000-0000-lost.zst").write_bytes(content[:50])
    requested_df = read_token_files(spark, path, [3, 99]).drop("start")
    assert_rows(requested_df, [(3, compute_expected_token_ids(rows[3][1]).tobytes())])
    with pytest.raises(PythonException, match="frame 0"):
        read_token_files(spark, path).collect()


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path, encoder):
    write_token_files(create_documents_df(spark, []), encoder, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            create_documents_df(spark, [(1, "a")]), encoder, str(tmp_path)
        )


def test_rejects_truncated_file_and_corrupt_metadata_or_frame():
    stream = pa.BufferOutputStream()
    writer = FrameWriter(stream, level=1)
    writer.add(b"content")
    writer.finish(b"note")
    valid_bytes = stream.getvalue().to_pybytes()
    assert FrameReader(pa.BufferReader(valid_bytes)).read(0) == b"content"
    # Simulate corruption in the metadata and in the frame content.
    corrupted = [
        valid_bytes.replace(b"note", b"nose"),
        valid_bytes.replace(b"con", b"pa_"),
    ]
    for invalid_bytes in (b"", valid_bytes[:-1], *corrupted):
        with pytest.raises(CorruptFileError):
            FrameReader(pa.BufferReader(invalid_bytes)).read(0)


FRAGMENTS = [
    *"aZ1.,' \n\t\r!éΣ数🙂\u0301\u00a0\u2028\x00\x1c\x85",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        _encode_by_word(
            _create_encoder_state(tokenizer(name)), pa.array(texts)
        ).to_pylist()
        == expected
    )


def test_full_cache_evicts_words_without_changing_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 20_000)
    monkeypatch.setattr(encoding, "PAGE_BYTES", 2_000)
    state = _create_encoder_state(tokenizer(VOCABULARY_FILE))
    for seed in [*range(30), 0, 29]:
        (token_ids,) = _encode_by_word(
            state, pa.array([generate_text(100, seed)])
        ).to_pylist()
        assert (
            token_ids
            == compute_expected_token_ids(generate_text(100, seed))[:-1].tolist()
        )
    assert sum(page.nbytes for page in state.words + state.ids) < 25_000
