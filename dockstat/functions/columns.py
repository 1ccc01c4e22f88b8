"""Column helpers shared by the jobs.  All are built-in Spark expressions, so
they stay inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch values at or above this are not seconds (milliseconds sent by mistake),
# and those before the year 1 are no dates; neither may reach time arithmetic,
# which would overflow.
MAX_EPOCH_SECONDS = 10 ** 11
MIN_EPOCH_SECONDS = -62_135_596_800 + 86_400

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# An ISO local date-time: 'yyyy-MM-ddTHH:mm', seconds (and a fraction) optional.
ISO_LOCAL_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as DOUBLE; NULL when either is NULL or the
    denominator is 0, so ANSI mode never raises a division error."""
    n = col_of(numerator).cast("double")
    d = col_of(denominator).cast("double")
    return F.when(d != 0, n / d)


def utilization_rate(bikes="num_bikes_available", docks="num_docks_available") -> Column:
    """Fill ratio bikes / (bikes + docks) as DOUBLE.

    NULL when either count is NULL or both sum to 0 (an offline station).  It
    is a fill ratio of the reported counts and ignores the station's capacity.
    """
    b = col_of(bikes).cast("long")
    d = col_of(docks).cast("long")
    return ratio(b, b + d)


def valid_epoch_seconds(epoch="last_reported") -> Column:
    """The epoch value when it can be seconds, else NULL."""
    e = col_of(epoch)
    return F.when((e >= F.lit(MIN_EPOCH_SECONDS)) & (e < F.lit(MAX_EPOCH_SECONDS)), e)


def wallclock(epoch_col: str = "last_reported", offset_hours: int = 0) -> Column:
    """Epoch seconds as a zone-free TIMESTAMP_NTZ wall clock.

    ``offset_hours`` shifts the clock (0 gives UTC).  Independent of the
    session time zone; NULL for NULL or non-second values.
    """
    shift = int(offset_hours) * 3600
    e = (f"(CASE WHEN `{epoch_col}` >= {MIN_EPOCH_SECONDS} AND `{epoch_col}` < {MAX_EPOCH_SECONDS} "
         f"THEN `{epoch_col}` + {shift} END)")
    return F.expr(f"timestampadd(SECOND, {e}, {_EPOCH_NTZ})")


def update_time_fields(epoch_col: str = "last_reported", offset_hours: int = 0) -> dict:
    """``last_updated`` text ('yyyy-MM-dd HH:mm:ss'), ``status_hour`` and
    ``status_date`` of an epoch-seconds column, all NULL for bad values."""
    clock = wallclock(epoch_col, offset_hours)
    return {
        "last_updated": F.date_format(clock, "yyyy-MM-dd HH:mm:ss"),
        "status_hour": F.hour(clock),
        "status_date": F.to_date(clock),
    }


def epoch_to_timestamp(epoch="last_reported") -> Column:
    """Epoch seconds as an instant (TIMESTAMP); NULL for non-second values."""
    return F.timestamp_seconds(valid_epoch_seconds(epoch))


def local_datetime(text="timestamp") -> Column:
    """ISO local date-time text as TIMESTAMP_NTZ, NULL when not valid.

    Accepts 'yyyy-MM-ddTHH:mm' with optional seconds; empty text, 'N/A' or
    hour 24 give NULL rather than an error.
    """
    t = col_of(text)
    return F.when(t.rlike(ISO_LOCAL_DATETIME), t.try_cast("timestamp_ntz"))


def decode_utf8(binary="msg_value") -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(col_of(binary).cast("string"))


def json_object(text, ddl: str) -> Column:
    """A text that is one complete JSON object, read with the fields ``ddl``;
    NULL for any other text, such as two objects in a row, an object with
    something after it, or single-quoted keys.

    Reading the text as the only element of an array makes the reader look
    at all of it.  The explicit mode keeps the optimizer from splitting one
    parse into one per extracted field.
    """
    return _only_element(text, f"STRUCT<{ddl}>")


def _only_element(text, kind: str) -> Column:
    elements = F.from_json(F.concat(F.lit("["), col_of(text), F.lit("]")), f"ARRAY<{kind}>",
                           {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    # Named once and used twice, so that the text is parsed once.
    return F.transform(F.array(elements), lambda found: F.when(F.size(found) == 1, found[0]))[0]


def json_object_as_map(text) -> Column:
    """A text that is one complete JSON object as a map of its keys to
    VARIANT values, else NULL."""
    return _only_element(text, "MAP<STRING, VARIANT>")


def is_json_object(text) -> Column:
    """True when ``text`` is one complete JSON object, else false."""
    return _only_element(text, "MAP<STRING, STRING>").isNotNull()


def md5_bucket(key, buckets: int = 100) -> Column:
    """Integer value of the first 8 hex digits of MD5(key) modulo ``buckets``.

    A stable hash split: the same key lands in the same bucket on any
    partitioning and in any engine that has MD5.
    """
    k = col_of(key)
    return (F.conv(F.substring(F.md5(F.encode(k, "UTF-8")), 1, 8), 16, 10)
            .cast("long") % F.lit(buckets)).cast("int")
