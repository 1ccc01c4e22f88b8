"""Message parsers: topic records to typed rows.

Each parser decodes ``msg_value`` as UTF-8, reads it as one JSON object with
the topic's fixed schema, and keeps one row per ``msg_offset`` (landed copies
count once).  Parsing is permissive and per field:

* a field that is missing, null or of another JSON type is NULL while the
  message's other fields are kept (a string ``"7"`` in a count, ``true`` in a
  flag count, a string coordinate);
* a JSON number sent as ``station_id`` becomes its digits as text;
* a message that is NULL, empty, truncated or not a JSON object gives a row
  whose fields are all NULL, and never stops the job.

Only the needed columns leave the parse, so the de-duplicating shuffle moves
narrow typed rows rather than raw message bytes.  Rows sharing an offset are
exact copies, so removing whole-row duplicates of the parsed rows is the
same as keeping one row per offset, and runs as a hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import json_object, local_datetime, update_time_fields
from .schemas import INFO_FIELDS, STATUS_FIELDS, WEATHER_FIELDS

# Variant type names of JSON numbers.
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# A whole text that could have been a JSON number.
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

_DDL_TYPES = {
    T.StringType: "STRING",
    T.IntegerType: "INT",
    T.LongType: "BIGINT",
    T.FloatType: "FLOAT",
    T.DoubleType: "DOUBLE",
    T.BooleanType: "BOOLEAN",
}


def _parse_ddl(fields, text_as_variant: bool = False) -> str:
    # With text_as_variant, text fields are read as VARIANT so that the JSON
    # type of the value can be checked; other fields take their type directly.
    def ddl(dtype):
        if text_as_variant and isinstance(dtype, T.StringType):
            return "VARIANT"
        return _DDL_TYPES[type(dtype)]
    return ", ".join(f"`{name}`: {ddl(dtype)}" for name, dtype in fields)


def _text_field(value: Column, allow_numbers: bool) -> Column:
    """A VARIANT value as text when it is a JSON string (or, with
    ``allow_numbers``, a JSON number), else NULL."""
    kind = F.schema_of_variant(value)
    ok = kind == F.lit("STRING")
    if allow_numbers:
        ok = ok | kind.rlike(_NUMERIC_VARIANT)
    return F.when(ok, value.cast("string"))


def _checked_text(raw: Column, text: Column, name: str, allow_numbers: bool) -> Column:
    """A text field read as STRING, checked for its JSON type.

    Read as STRING, any JSON value comes back as text (a number as its
    digits, ``true`` as "true", an object as its JSON).  Only values that
    could have been something other than a JSON string (``true``,
    ``false``, text starting with ``{`` or ``[``, or numeric-looking text
    when numbers are not allowed) are re-read as VARIANT to check their
    type; all others are strings as they are.
    """
    doubtful = raw.isin("true", "false") | raw.startswith("{") | raw.startswith("[")
    if not allow_numbers:
        doubtful = doubtful | raw.rlike(_NUMBER)
    exact = _text_field(json_object(text, f"`{name}`: VARIANT").getField(name), allow_numbers)
    return F.when(doubtful, exact).otherwise(raw)


def _float_field(value: Column) -> Column:
    # JSON numbers never parse to NaN or infinity; those come from strings
    # such as "NaN", which the schema treats as a wrong type.
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parsed_fields(text: Column, fields, id_field: str | None = None) -> list[Column]:
    """Typed columns of a JSON object text, named as ``fields``; the text is
    parsed once for all of them."""
    parsed = json_object(text, _parse_ddl(fields, text_as_variant=True))
    out = []
    for name, dtype in fields:
        value = parsed.getField(name)
        if isinstance(dtype, T.StringType):
            value = _text_field(value, allow_numbers=(name == id_field))
        elif isinstance(dtype, (T.FloatType, T.DoubleType)):
            value = _float_field(value)
        out.append(value.alias(name))
    return out


def _finish(value: Column, dtype, name: str, allow_numbers: bool) -> Column:
    if isinstance(dtype, T.StringType):
        return _checked_text(value, message_text(), name, allow_numbers)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return _float_field(value)
    return value


def parse_records(log: DataFrame, keep: list[str], fields,
                  id_field: str | None = None) -> DataFrame:
    """``keep`` columns plus the typed fields of each message's JSON object.

    The parsed record is produced by a generator (one row per message, an
    all-NULL row when the text is not an object), so the optimizer cannot
    copy the parse into filters pushed below it: each message is parsed
    exactly once, after any repartitioning of the raw log.
    """
    parsed = json_object(message_text(), _parse_ddl(fields))
    raw = log.select(*keep, "msg_value", F.inline(F.array(parsed)))
    return raw.select(*keep, *[_finish(F.col(f"`{name}`"), dtype, name, name == id_field)
                               .alias(name) for name, dtype in fields])


def message_text(binary: str = "msg_value") -> Column:
    """The message bytes as text for the JSON reader."""
    return F.col(binary).cast("string")


def parse_status(log: DataFrame, keep_arrival: bool = False, distinct: bool = True) -> DataFrame:
    """Status messages to typed rows with UTC update time, hour and date.

    Columns: ``msg_offset``, the eleven status fields, ``last_updated``
    ('yyyy-MM-dd HH:mm:ss' UTC), ``status_hour`` and ``status_date``; the
    three derived columns are NULL when ``last_reported`` is NULL or not in
    seconds (at least 10^11).  ``keep_arrival`` also keeps ``appended_at``.
    ``distinct=False`` skips removing landed copies (for streams, which
    remove them upstream with bounded state).
    """
    keep = ["msg_offset", "appended_at"] if keep_arrival else ["msg_offset"]
    typed = parse_records(log, keep, STATUS_FIELDS, id_field="station_id")
    derived = update_time_fields("last_reported")
    out = typed.select("*", *[c.alias(n) for n, c in derived.items()])
    return out.distinct() if distinct else out


def parse_weather(log: DataFrame, keep_arrival: bool = False, distinct: bool = True) -> DataFrame:
    """Weather messages to typed rows with the local reading hour and date.

    ``timestamp`` is local wall-clock text; ``weather_hour`` and
    ``weather_date`` read it as an ISO local date-time without any zone
    conversion, NULL when it is not a valid date-time.
    """
    keep = ["msg_offset", "appended_at"] if keep_arrival else ["msg_offset"]
    typed = parse_records(log, keep, WEATHER_FIELDS)
    clock = local_datetime("timestamp")
    out = typed.select("*", F.hour(clock).alias("weather_hour"),
                       F.to_date(clock).alias("weather_date"))
    return out.distinct() if distinct else out


def parse_station_info(log: DataFrame) -> DataFrame:
    """Station information messages to typed rows, one per message.

    Re-sent polls all stay (no de-duplication of stations); names are kept
    exactly as sent.
    """
    return parse_records(log, ["msg_offset", "appended_at"], INFO_FIELDS,
                         id_field="station_id").distinct()
