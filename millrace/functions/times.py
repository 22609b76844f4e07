"""Date and time expressions. All use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.numbers import floor_div

# Durations in microseconds, the unit of Spark's timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Flow exporter timestamp format: UTC, with optional six-digit fractional seconds.
_FLOW_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{6})?\z"
_WHOLE_SECOND_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_FULL_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSSSSS")
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# One day inside the timestamp range, so truncating to the hour or day cannot overflow.
_MAX_EPOCH_MILLIS = (2**63 - DAY) // 1000
_EPOCH_WEEKDAY = 3


def parse_flow_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` as a UTC timestamp; null for other formats and invalid dates."""
    return F.when(text.rlike(_FLOW_TIME), from_utc_ntz(text))


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, a date, or the string form of either to a timestamp, interpreting it as UTC."""
    since_epoch = timestamp_ntz.try_cast("timestamp_ntz") - F.expr(_EPOCH_NTZ)
    return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def format_flow_time(timestamp_ntz: Column) -> Column:
    """Format a TIMESTAMP_NTZ as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, with six fractional digits even for whole seconds."""
    text = timestamp_ntz.cast("string")
    with_dot = F.when(
        F.octet_length(text) == _WHOLE_SECOND_LENGTH, F.concat(text, F.lit("."))
    ).otherwise(text)
    return F.rpad(with_dot, _FULL_LENGTH, "0")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH_NTZ))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null if out of range (about 290,000 years from the epoch)."""
    return F.timestamp_millis(
        F.when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    )


def time_bucket_index(timestamp: Column | str, duration: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``duration`` microseconds that contains ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), duration)


def time_bucket_start(timestamp: Column | str, duration: int) -> Column:
    """Return the start of the epoch-aligned bucket of ``duration`` microseconds that contains ``timestamp``."""
    return F.timestamp_micros(time_bucket_index(timestamp, duration) * duration)


def sliding_window_starts(timestamp: Column | str, duration: int, slide: int) -> Column:
    """Return an array of the start times of all sliding windows that contain ``timestamp``."""
    latest_index = time_bucket_index(timestamp, slide)
    return F.array(
        *(
            F.timestamp_micros((latest_index - offset) * slide)
            for offset in range(duration // slide)
        )
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return F.date_sub(date, F.pmod(F.unix_date(date) + _EPOCH_WEEKDAY, F.lit(7)))
