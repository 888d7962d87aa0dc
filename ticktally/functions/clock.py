"""Epoch-aligned tumbling windows and ticks. Durations are in whole seconds.

Windows are half-open. The reading at tick ``T`` covers rows with ``ts < T``, so a row exactly on
a tick belongs to the next one. All functions are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, pmod, timestamp_micros, unix_micros

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# The last millisecond of the year 9999.
MAX_EPOCH_MILLIS = 253_402_300_799_999


def shift(ts: Column | str, seconds: int) -> Column:
    """Offset ``ts`` by the given number of seconds."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def window_start(ts: Column | str, seconds: int) -> Column:
    """Return the start of the window containing ``ts``."""
    return timestamp_micros(_floor_micros(ts, seconds))


def next_tick(ts: Column | str, seconds: int) -> Column:
    """Return the first tick strictly after ``ts``, which is the end of its window."""
    return timestamp_micros(_floor_micros(ts, seconds) + seconds * MICROS_PER_SECOND)


def millis_window_start(epoch_millis: str, seconds: int) -> Column:
    """Return ``window_start`` for an epoch-milliseconds column, or null on timestamp overflow."""
    start_sql = f"try_subtract({epoch_millis}, pmod({epoch_millis}, {seconds * 1000}))"
    return expr(f"timestamp_micros(try_multiply({start_sql}, 1000))")


def hour_partition_value(ts: str) -> Column:
    """Return the UTC hour of ``ts`` as a numeric partition value, such as 2024030422."""
    date_sql = f"date_from_unix_date(int(floor(unix_seconds({ts}) / {DAY})))"
    hour_sql = f"pmod(unix_seconds({ts}), {DAY}) div {HOUR}"
    return expr(
        f"((year({date_sql}) * 100L + month({date_sql})) * 100 + day({date_sql})) * 100 + {hour_sql}"
    )


def hour_label_at(epoch_seconds: int) -> int:
    """Compute ``hour_partition_value`` in Python for a single epoch timestamp."""
    return int(datetime.fromtimestamp(epoch_seconds, UTC).strftime("%Y%m%d%H"))


def _floor_micros(ts: Column | str, seconds: int) -> Column:
    if seconds <= 0:
        raise ValueError(f"a window must last at least one second, not {seconds}")
    micros = unix_micros(ts)
    return micros - pmod(micros, seconds * MICROS_PER_SECOND)
