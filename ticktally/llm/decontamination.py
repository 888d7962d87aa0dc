"""Detect benchmark contamination with a q-gram filter (Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``k`` edits shares at
least ``m + 1 - q * (k + 1)`` q-grams with the text, all on ``k + 1`` adjacent diagonals. Shared
q-grams are counted in overlapping bands of diagonals, and only bands that reach this threshold are
aligned. The filter has no false negatives. The benchmark is broadcast in blocks of bounded size,
and only each block's matches are materialized until the last block has been processed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ticktally.llm.arrays import (
    GOLDEN_GAMMA,
    normalize_code_points,
    chunk_by_weight,
    concat_ranges,
    find_run_offsets,
    to_struct_lists,
)
from ticktally.llm.frames import nest_columns, map_texts, unnest_columns, sanitized_text
from ticktally.operators.joins import lookup_join
from ticktally.sources.storage import materialize

# Benchmark characters per pass over the corpus. The index takes about 70 bytes per character.
BLOCK_CHARS = 2_000_000

# Chunk sizes for counting q-gram hits and for aligning bands.
CHUNK_HITS = 1_000_000
CHUNK_BANDS = 8192

_OVERLAPS_SCHEMA = "array<struct<item_id:long,start:long,end:long,edits:long>>"


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching parameters. Lengths are in normalized characters (see ``find_overlaps``)."""

    # Items are split into passages of this length, one every ``stride``; shorter items stay whole.
    passage: int = 100
    stride: int = 25
    # Items shorter than this are skipped because they could match by chance.
    shortest: int = 20
    edit_rate: float = 0.08
    q: int = 10

    def __post_init__(self):
        if not 0 < self.q <= self.shortest <= self.passage or self.stride < 1:
            raise ValueError("lengths must be positive, with q <= shortest <= passage")

    @property
    def half_band(self) -> int:
        """The maximum number of diagonals a match can span, which is half the band width."""
        return int(self.budget(self.passage)) + 1

    def budget(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the edits allowed by ``edit_rate``, capped so at least one q-gram stays intact."""
        max_edits = np.floor(lengths * self.edit_rate + 1e-9).astype(np.int64)
        return np.minimum(max_edits, lengths // self.q - 1)

    def needed(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared q-grams for a match within the edit budget."""
        return lengths + 1 - self.q * (self.budget(lengths) + 1)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add an ``overlaps`` column matching ``text`` against ``benchmark`` (``item_id``, ``text``).

    An overlap is a span that matches passages of one item: ``item_id``, ``start`` and exclusive
    ``end`` in code points, and the minimum ``edits`` among those passages. Matching is
    case-insensitive, and each run of non-alphanumeric characters counts as one space.

    Null and empty texts on either side never match. Items with identical text are all reported, but
    duplicate benchmark rows only once. Rows of ``docs`` are evaluated independently, so duplicates
    and null ids are preserved. An existing ``overlaps`` column is replaced.
    """
    return unnest_columns(
        _attach_overlaps(docs, benchmark, config, block_chars), "overlaps"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop rows in which ``find_overlaps`` finds a match, and return the rest unchanged."""
    return unnest_columns(
        _attach_overlaps(docs, benchmark, config, block_chars).filter(
            "size(overlaps) = 0"
        )
    )


def _attach_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, block_chars: int
) -> DataFrame:
    df = nest_columns(docs, text=col("text"))
    empty_array = array().cast(_OVERLAPS_SCHEMA)
    blocks = _split_benchmark(benchmark, block_chars)
    df = df.withColumn(
        "found", _build_overlaps_column(blocks.pop(), config) if blocks else empty_array
    )
    overlaps = col("found")
    if blocks:
        earlier_df = _scan_benchmark_blocks(docs, blocks, config)
        df = lookup_join(
            df.select("*", _text_fingerprint()), earlier_df, ["fingerprint"], "left"
        )
        overlaps = concat(overlaps, coalesce("earlier", empty_array))
    return df.select("row", sort_array(array_distinct(overlaps)).alias("overlaps"))


def _scan_benchmark_blocks(
    docs: DataFrame, blocks: list[DataFrame], config: MatchConfig
) -> DataFrame:
    """Return the ``fingerprint`` and overlaps of each text that matches any of ``blocks``.

    Each block is scanned in a separate pass, so a worker never holds more than one index.
    """

    def scan_block(items: DataFrame) -> DataFrame:
        df = docs.select(
            _text_fingerprint(), _build_overlaps_column(items, config).alias("found")
        )
        return materialize(
            df.select("fingerprint", explode("found").alias("one")).distinct()
        )

    hits_df = reduce(DataFrame.union, map(scan_block, blocks))
    return materialize(
        hits_df.groupBy("fingerprint").agg(collect_list("one").alias("earlier"))
    )


def _text_fingerprint() -> Column:
    hashes = (xxhash64(lit(name), "text").alias(name) for name in ("one", "two"))
    return struct(*hashes).alias("fingerprint")


def _split_benchmark(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """Hash-partition the benchmark into deduplicated blocks of about ``block_chars`` characters."""
    items_df = benchmark.select(col("item_id").cast("long"), sanitized_text())
    n_blocks = -(
        -(items_df.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [items_df.filter(block_id == i).distinct() for i in range(n_blocks)]


def _build_overlaps_column(items: DataFrame, config: MatchConfig) -> Column:
    index = items.sparkSession.sparkContext.broadcast(
        _build_index(items.toArrow(), config)
    )
    return map_texts(
        lambda texts: _compute_overlaps(texts, index.value, config), _OVERLAPS_SCHEMA
    )


def _normalize(texts: pa.Array) -> SimpleNamespace:
    """Return code points with one 0 after each word (``letters``) and source indices (``places``)."""
    chars, source_offsets = normalize_code_points(texts)
    keep_mask = chars > 0
    keep_mask[1:] |= chars[:-1] > 0
    positions = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(positions, source_offsets)
    return SimpleNamespace(
        letters=chars[positions],
        bounds=offsets,
        places=positions,
        origins=source_offsets,
    )


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """Return a 32-bit hash of the q-gram at each position. Collisions can only add candidates."""
    n_qgrams = max(len(chars) - q + 1, 0)
    hashes = np.zeros(n_qgrams, np.uint32)
    multiplier = np.uint32(GOLDEN_GAMMA >> np.uint64(32))
    for offset in range(q):
        hashes += chars[offset : offset + n_qgrams]
        hashes *= multiplier
    return hashes


def _build_index(items: pa.Table, config: MatchConfig) -> SimpleNamespace:
    """Split items into passages and build an inverted index from q-grams to passage positions."""
    text = _normalize(items["text"].combine_chunks())
    passages = []
    for item, (item_start, item_end) in enumerate(pairwise(text.bounds.tolist())):
        length = min(item_end - 1 - item_start, config.passage)
        if length >= config.shortest:
            last_start = item_end - 1 - length
            passages += [
                (item, pos, length)
                for pos in (*range(item_start, last_start, config.stride), last_start)
            ]
    item, start, length = np.array(passages, np.int64).reshape(-1, 3).T

    counts = length - config.q + 1
    passage = np.repeat(np.arange(len(start)), counts)
    positions = concat_ranges(start, counts)
    hashes = _hash_qgrams(text.letters, config.q)[positions]
    order = np.argsort(hashes)
    posting_offsets = find_run_offsets(hashes[order])
    unique_hashes = hashes[order[posting_offsets[:-1]]]
    # A sparse bitmap of hash prefixes rejects most q-grams without a binary search.
    shift = 32 - min(len(unique_hashes).bit_length() + 5, 25)
    prefix_bitmap = np.zeros(1 << (32 - shift), bool)
    prefix_bitmap[unique_hashes >> shift] = True
    return SimpleNamespace(
        item_ids=items["item_id"].combine_chunks(),
        letters=text.letters,
        passages=SimpleNamespace(item=item, start=start, length=length),
        shift=shift,
        is_listed=prefix_bitmap,
        grams=unique_hashes,
        postings=posting_offsets,
        passage=passage[order].astype(np.int32),
        offset=(positions - start[passage])[order].astype(np.int32),
    )


def _compute_overlaps(
    texts: pa.Array, index: SimpleNamespace, config: MatchConfig
) -> pa.Array:
    text = _normalize(texts)
    match_chunks = [np.zeros((5, 0), np.int64)]
    for bands in _find_candidate_bands(text, index, config):
        for offset in range(0, bands.shape[1], CHUNK_BANDS):
            matches = _align_bands(
                text, index, config, *bands[:, offset : offset + CHUNK_BANDS]
            )
            match_chunks.append(_merge_matches(*matches))
    row, item, start, end, edits = _merge_matches(*np.concatenate(match_chunks, axis=1))
    return to_struct_lists(
        len(texts),
        row,
        item_id=index.item_ids.take(item),
        start=text.places[start] - text.origins[row],
        end=text.places[end - 1] + 1 - text.origins[row],
        edits=edits,
    )


def _find_candidate_bands(
    text: SimpleNamespace, index: SimpleNamespace, config: MatchConfig
) -> Iterator[np.ndarray]:
    """Yield the row, passage and first diagonal of each band that meets the q-gram threshold."""
    hashes = _hash_qgrams(text.letters, config.q)
    positions = np.flatnonzero(index.is_listed.take(hashes >> index.shift))
    qgram_idx = np.searchsorted(index.grams, hashes[positions])
    is_shared = index.grams.take(qgram_idx, mode="clip") == hashes[positions]
    positions = positions[is_shared]
    qgram_idx = qgram_idx[is_shared]
    rows = np.searchsorted(text.bounds, positions, side="right") - 1
    counts = index.postings[qgram_idx + 1] - index.postings[qgram_idx]

    # Add virtual padding between texts so that no band contains hits from two of them.
    half_band = config.half_band
    padding = config.passage + 4 * half_band
    n_bands = (len(text.letters) + padding * len(text.bounds)) // half_band
    for start, end in chunk_by_weight(counts, CHUNK_HITS):
        chunk = slice(start, np.searchsorted(positions, positions[end - 1] + padding))
        hits = concat_ranges(index.postings[qgram_idx[chunk]], counts[chunk])
        padded_pos = np.repeat(
            positions[chunk] + padding * (rows[chunk] + 1), counts[chunk]
        )
        keys = (
            index.passage[hits] * np.int64(n_bands)
            + (padded_pos - index.offset[hits]) // half_band
        )
        keys, hit_counts = np.unique(
            np.concatenate([keys, keys - 1]), return_counts=True
        )
        passage, band = np.divmod(keys, n_bands)
        is_candidate = hit_counts >= config.needed(index.passages.length[passage])
        passage = passage[is_candidate]
        diagonal = band[is_candidate] * half_band
        padded_ends = text.bounds[1:] + padding * np.arange(1, len(text.bounds))
        row = np.searchsorted(padded_ends, diagonal, side="right")
        yield np.stack([row, passage, diagonal - padding * (row + 1)])


def _align_bands(
    text: SimpleNamespace,
    index: SimpleNamespace,
    config: MatchConfig,
    row: np.ndarray,
    passage: np.ndarray,
    diagonal: np.ndarray,
) -> np.ndarray:
    """Return the row, item, start, end and edits of each band's best alignment within the budget.

    Computes a banded edit distance. Each cell encodes ``edits * width + offset``, where ``offset``
    is the diagonal within the band on which the cell's path began.
    """
    width = 2 * config.half_band
    start = index.passages.start[passage]
    length = index.passages.length[passage]
    text_start = text.bounds[row]
    text_end = text.bounds[row + 1] - 1
    positions = diagonal + np.arange(length.max() + width)[:, None]
    text_window = text.letters.take(positions, mode="clip").astype(np.int32)
    text_window[(positions < text_start) | (positions >= text_end)] = -1
    passage_chars = index.letters.take(
        start + np.arange(length.max())[:, None], mode="clip"
    )

    offsets = np.arange(width, dtype=np.int32)[:, None]
    cells = np.repeat(offsets, len(row), axis=1)
    for i, chars in enumerate(passage_chars.astype(np.int32)):
        next_cells = cells + (text_window[i : i + width] != chars) * np.int32(width)
        np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
        next_cells = (
            np.minimum.accumulate(next_cells - offsets * width) + offsets * width
        )
        cells = np.where(i < length, next_cells, cells)

    edits, start_offset = np.divmod(cells.min(axis=0), width)
    span = np.clip(
        [diagonal + start_offset, diagonal + cells.argmin(axis=0) + length],
        text_start,
        text_end,
    )
    matches = np.stack([row, index.passages.item[passage], *span, edits])
    return matches[:, edits <= config.budget(length)]


def _merge_matches(
    row: np.ndarray,
    item: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    edits: np.ndarray,
) -> np.ndarray:
    """Sort matches by row and merge overlapping or adjacent spans of the same item."""
    order = np.lexsort((start, item, row))
    row = row[order]
    item = item[order]
    start = start[order]
    end = end[order]
    edits = edits[order]
    # Shift each (row, item) group past the previous one so a single running maximum covers all.
    group_offsets = find_run_offsets(row, item)
    shift = np.repeat(group_offsets[:-1], np.diff(group_offsets)) * (
        end.max(initial=0) + 1
    )
    max_end = np.maximum.accumulate(end + shift)
    run_starts = np.flatnonzero(start + shift > np.concatenate([[-1], max_end])[:-1])
    merged = np.maximum.reduceat(end, run_starts), np.minimum.reduceat(
        edits, run_starts
    )
    return np.stack([row[run_starts], item[run_starts], start[run_starts], *merged])
