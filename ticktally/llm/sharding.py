"""Size-balanced sharding by sampled range partitioning. Rows are processed only by SQL functions.

A document's key is its text hash followed by its id hash, so shards are well mixed and duplicate
texts sort together. Quantiles of a size-weighted sample split the key space into many small ranges.
Their exact sizes are computed, oversized ones are resampled and split again, and consecutive ranges
form the shards. Row numbers are computed per range, never per shard or large duplicate group.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    conv,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftrightunsigned,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from ticktally.llm.frames import nest_columns, unnest_columns, deterministic_uniform
from ticktally.sources.storage import materialize

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8

# The target range size is the smaller of these two, unless that would exceed ``MAX_RANGES`` ranges.
RANGES_PER_SHARD = 128
RANGE_BYTES = 256 << 20
MAX_RANGES = 1 << 17

# Together with the number of ranges, this bounds the sample size.
SAMPLES_PER_RANGE = 8

# A range is oversized if it exceeds this multiple of the target size.
SKEW_FACTOR = 3

# Byte width of each of a key's two hashes, and of the integers in a lookup table.
_WORD_BYTES = 8


@dataclass(frozen=True)
class _SizeLimits:
    """Target range size and maximum duplicate group size per range and per shard, in bytes."""

    aim: float
    copies_in_range: float
    copies_in_shard: float

    def is_overfull(self, one: Row) -> bool:
        max_bytes = (
            SKEW_FACTOR * self.aim if _has_multiple_texts(one) else self.copies_in_range
        )
        return one.bytes > max_bytes


def assign_shards(docs: DataFrame, shards: int, group_share: float = 0.04) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, the row's consecutive zero-based index in its shard.

    The size is the UTF-8 byte length of ``text`` (0 if null) plus 8. Duplicate texts share a shard
    unless their total size exceeds both ``group_share`` of a shard and the largest document.
    This also applies to duplicate rows and null ids, and every row gets its own slot.
    Shards may be empty for small inputs. Existing columns with the output names are overwritten.
    """
    if not 0 < shards <= MAX_RANGES:
        raise ValueError(f"there can be 1 to {MAX_RANGES} shards")
    size = zeroifnull(octet_length("text")).cast("long") + RECORD_OVERHEAD
    rows = nest_columns(
        docs, key=concat(_hash_bytes("text"), _hash_bytes("doc_id")), size=size
    )
    keys = materialize(rows.select("key", "size"))
    ranges = _collect_range_stats(keys, [])
    limits = _compute_size_limits(ranges, shards, group_share)
    split_points, ranges = _split_skewed_ranges(keys, [], ranges, limits)
    if hot_keys := [stats.low for stats in ranges if limits.is_overfull(stats)]:
        rows, keys = _salt_hot_keys(rows, keys, hot_keys)
        split_points, ranges = _split_skewed_ranges(
            keys, split_points, _collect_range_stats(keys, split_points), limits
        )

    shard, first_slot = map(
        _lookup_by_range,
        _assign_ranges_to_shards(ranges, len(split_points) + 1, shards, limits),
    )
    row_index = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    sharded = rows.withColumn("range", _find_range_index(split_points)).withColumns(
        {"shard": shard.cast("int"), "slot": first_slot + row_index}
    )
    return unnest_columns(sharded, "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_size_limits(
    ranges: list[Row], shards: int, group_share: float
) -> _SizeLimits:
    total = sum(stats.bytes for stats in ranges)
    max_doc_bytes = max((stats.largest for stats in ranges), default=0)
    target_bytes = max(
        min(total / shards / RANGES_PER_SHARD, RANGE_BYTES), total / MAX_RANGES
    )
    group_limit = group_share * total / shards
    return _SizeLimits(
        target_bytes,
        max(min(SKEW_FACTOR * target_bytes, group_limit), max_doc_bytes),
        max(group_limit, max_doc_bytes),
    )


def _salt_hot_keys(
    rows: DataFrame, keys: DataFrame, hot_keys: list[bytes]
) -> tuple[DataFrame, ...]:
    """Salt ``hot_keys`` in both DataFrames by replacing the id hash with a hashed unique row id."""
    is_hot_key = col("key").isin(hot_keys)
    salted_key = concat(
        substring("key", 1, _WORD_BYTES), _hash_bytes(monotonically_increasing_id())
    )
    # Materialize so the generated row ids stay stable across task retries.
    salted = materialize(rows.filter(is_hot_key).withColumn("key", salted_key))
    return tuple(
        df.filter(~is_hot_key).union(salted.select(df.columns)) for df in (rows, keys)
    )


def _split_skewed_ranges(
    keys: DataFrame, split_points: list[bytes], ranges: list[Row], limits: _SizeLimits
) -> tuple[list[bytes], list[Row]]:
    """Split until only single-key ranges are oversized. Return the split points and range stats."""
    target_bytes = limits.aim
    for attempt in count():
        oversized = [
            stats
            for stats in ranges
            if limits.is_overfull(stats) and stats.low != stats.high
        ]
        if not oversized:
            return split_points, ranges
        samples = defaultdict(list)
        for key, weight in _sample_keys(
            keys, target_bytes / SAMPLES_PER_RANGE, attempt
        ):
            samples[bisect_right(split_points, key)].append((key, weight))
        new_points = [
            point
            for stats in oversized
            for point in _compute_split_points(
                stats, samples[stats.range], target_bytes
            )
        ]
        split_points = sorted({*split_points, *new_points})
        ranges = _collect_range_stats(keys, split_points)


def _collect_range_stats(keys: DataFrame, split_points: list[bytes]) -> list[Row]:
    stats = keys.groupBy(_find_range_index(split_points).alias("range")).agg(
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
        F.max("size").alias("largest"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    return sorted(stats.collect())


def _sample_keys(keys: DataFrame, step: float, seed: int) -> list[Row]:
    """Sample about one key per ``step`` bytes, each weighted by the bytes it represents."""
    sampled = keys.filter(deterministic_uniform("key", lit(seed)) * step < col("size"))
    return sampled.groupBy("key").agg(F.sum(greatest("size", lit(step)))).collect()


def _has_multiple_texts(one: Row) -> bool:
    return one.low[:_WORD_BYTES] != one.high[:_WORD_BYTES]


def _compute_split_points(
    stats: Row, samples: list[tuple[bytes, float]], target_bytes: float
) -> Iterator[bytes]:
    """Yield split points about ``target_bytes`` apart, by text hash if texts differ, else by id hash."""
    prefix_length = _WORD_BYTES if _has_multiple_texts(stats) else 2 * _WORD_BYTES

    def prefix_to_key(prefix: int) -> bytes:
        return prefix.to_bytes(prefix_length).ljust(2 * _WORD_BYTES, b"\0")

    # Splitting at the highest prefix guarantees progress regardless of the sample.
    yield prefix_to_key(int.from_bytes(stats.high[:prefix_length]))
    weights = Counter()
    for key, weight in samples:
        weights[int.from_bytes(key[:prefix_length])] += weight
    cumulative_weight = 0.0
    for prefix, weight in sorted(weights.items()):
        if (
            cumulative_weight + weight
        ) // target_bytes > cumulative_weight // target_bytes:
            yield prefix_to_key(prefix)
        if weight >= target_bytes:
            yield prefix_to_key(prefix + 1)
        cumulative_weight += weight


def _assign_ranges_to_shards(
    ranges: list[Row], range_count: int, shards: int, limits: _SizeLimits
) -> tuple[list[int], list[int]]:
    """Return each range's shard and first slot. A group's byte midpoint determines its shard."""
    total = sum(stats.bytes for stats in ranges)
    shard_ids = [0] * range_count
    first_slots = [0] * range_count
    row_counts, byte_offset = Counter(), 0
    for group in _group_ranges(ranges, limits.copies_in_shard):
        size = sum(stats.bytes for stats in group)
        shard = (2 * byte_offset + size) * shards // (2 * total)
        for stats in group:
            shard_ids[stats.range], first_slots[stats.range] = shard, row_counts[shard]
            row_counts[shard] += stats.rows
        byte_offset += size
    return shard_ids, first_slots


def _group_ranges(ranges: list[Row], most_bytes: float) -> Iterator[list[Row]]:
    """Group ranges by text hash to share a shard. Oversized groups are split into single ranges."""
    for _, same_text_ranges in groupby(ranges, lambda one: one.low[:_WORD_BYTES]):
        group = list(same_text_ranges)
        if sum(stats.bytes for stats in group) <= most_bytes:
            yield group
        else:
            yield from ([stats] for stats in group)


def _hash_bytes(column: Column | str) -> Column:
    """Return a binary hash whose top bit is 0, so incrementing it cannot overflow."""
    return unhex(
        lpad(F.hex(shiftrightunsigned(xxhash64(column), 1)), 2 * _WORD_BYTES, "0")
    )


def _find_range_index(split_points: list[bytes]) -> Column:
    """Count the split points at or below ``key`` using binary search."""
    steps = lit([2**power for power in range(len(split_points).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        candidate = index + step
        is_at_or_below_key = _lookup_binary_entry(
            split_points, 2 * _WORD_BYTES, candidate - 1
        ) <= col("key")
        return when(
            (candidate <= len(split_points)) & is_at_or_below_key, candidate
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _lookup_by_range(numbers: list[int]) -> Column:
    entry = _lookup_binary_entry(
        [number.to_bytes(_WORD_BYTES) for number in numbers], _WORD_BYTES, col("range")
    )
    return conv(F.hex(entry), 16, 10).cast("long")


def _lookup_binary_entry(table: list[bytes], width: int, index: Column) -> Column:
    """Look up an entry in a table packed into one binary literal to keep query planning cheap."""
    return substring(lit(b"".join(table)), index * width + 1, width)
