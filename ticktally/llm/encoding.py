"""Encode texts to token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ticktally.llm.arrays import from_binary, chunk_texts, to_binary
from ticktally.llm.frames import limit_arrow_batch_size

# Bytes of text encoded per chunk, and bytes of uncached text passed per tokenizer call.
CHUNK_BYTES = 6 << 20
TOKENIZER_CALL_BYTES = 64 << 10

# Size limit and page size of the per-worker word cache. Appends only copy the last page.
MEMO_BYTES = 48 << 20
PAGE_BYTES = 1 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Word-by-word encoding is enabled only if it matches whole-text encoding on these samples.
PROBE_TEXTS = (
    "It's the end of the line.  We'll see, won't we?!\n\n\tIn 1,024.50 days...\r\n x.y,z ",
    " Ça été  déjà vu.\nÉ ́ΟΔΟΣ. 数据　 集 🙂, ok. \n",
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


class Encoder:
    """Encodes each text as ``encode(text, add_special_tokens=False)`` followed by ``end_id``.

    Most words in a corpus repeat, so if the tokenizer never merges across words, each worker
    encodes a word once and caches its ids, which is several times faster. The vocabulary file is
    read on the driver; executors do not need access to it.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        limit_arrow_batch_size(spark)
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self.by_word = _supports_wordwise_encoding(tokenizer)
        # Workers reuse their copy of a broadcast value across tasks, so the cache persists too.
        self._state = spark.sparkContext.broadcast(_create_encoder_state(tokenizer))

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode ``text`` inside a task, yielding (rows, token ids, offsets) for each chunk."""
        # Spark runs one task per core, so extra threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state = self._state.value
        for batch in batches:
            for chunk in chunk_texts(batch["text"], CHUNK_BYTES):
                texts = batch["text"][chunk]
                id_lists = (
                    _encode_by_word(state, texts)
                    if self.by_word
                    else _encode_texts(state.tokenizer, texts)
                )
                offsets = id_lists.offsets.to_numpy()
                ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self.end_id)
                yield batch[chunk], ids, offsets + np.arange(len(offsets))
                pa.default_memory_pool().release_unused()


def _create_encoder_state(tokenizer: Tokenizer) -> SimpleNamespace:
    empty_words = pa.array([], pa.string())
    return SimpleNamespace(
        tokenizer=tokenizer,
        words=[empty_words],
        ids=[_encode_texts(tokenizer, empty_words)],
    )


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probes = pa.array(
        [*PROBE_TEXTS, *(f"a {token} b{token}." for token in added_tokens)]
    )
    return _encode_by_word(_create_encoder_state(tokenizer), probes).equals(
        _encode_texts(tokenizer, probes)
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encoded_chunks = [pa.array([], _TOKEN_IDS_TYPE)]
    for chunk in chunk_texts(texts, TOKENIZER_CALL_BYTES):
        encodings = tokenizer.encode_batch_fast(
            texts[chunk].to_pylist(), add_special_tokens=False
        )
        encoded_chunks.append(
            pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(encoded_chunks)


def _encode_by_word(state: SimpleNamespace, texts: pa.Array) -> pa.ListArray:
    words, offsets = _split_words(texts)
    dict_encoded = words.dictionary_encode()
    ids = _encode_words_cached(state, dict_encoded.dictionary).take(
        dict_encoded.indices
    )
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace begins, and between a letter and a period or comma."""
    data, offsets = from_binary(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > 0x20) & (data < 0x7F)
    # These are the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary(data, word_offsets).view(pa.string()), np.searchsorted(
        word_offsets, offsets
    )


def _encode_words_cached(state: SimpleNamespace, words: pa.Array) -> pa.ListArray:
    """Return the token ids of distinct ``words``, encoding and caching any cache misses."""
    while (
        state.words[1:]
        and sum(page.nbytes for page in state.words + state.ids) > MEMO_BYTES
    ):
        # Evict the newest page: frequent words are seen first, so older pages get more hits.
        del state.words[-1], state.ids[-1]
    word_indices = pc.index_in(pa.chunked_array(state.words), value_set=words)
    cached_ids = pa.chunked_array(state.ids).filter(word_indices.is_valid())
    hit_indices = word_indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(words)), hit_indices)
    new_words = words.take(miss_indices)
    new_ids = _encode_texts(state.tokenizer, new_words)

    is_page_full = state.words[-1].nbytes >= PAGE_BYTES
    for pages, entries in ((state.words, new_words), (state.ids, new_ids)):
        pages.append(
            entries if is_page_full else pa.concat_arrays([pages.pop(), entries])
        )
    positions = np.empty(len(words), np.int64)
    positions[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
    return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(positions)
