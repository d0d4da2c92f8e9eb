"""The wire format of a reading: UTF-8 JSON text on the topic.

Parsing uses ``from_json`` against the fixed eight-field schema: unknown keys
are ignored, missing keys and JSON null give NULL, key names are
case-sensitive, and NaN and Infinity are accepted as numbers.

The parser stops after the first object and would ignore what follows it. So
the text is put into a list inside an object that ends with a mark of its own:
only text that is exactly one object gives a list of one and the mark. A hidden
corrupt-record column tells mistyped fields apart from good rows, so routing
needs no second parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.config import EVENT_TIME_PATTERN
from roadflow.functions.time import format_event_time
from roadflow.schemas import READING_FIELDS, WIRE_READING

CORRUPT_FIELD = "_corrupt_record"

_PARSE_SCHEMA = T.StructType(
    [
        T.StructField("readings", T.ArrayType(WIRE_READING)),
        T.StructField("complete", T.BooleanType()),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowNonNumericNumbers": "true",
}


def decode_value(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; NULL stays NULL."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


def parse_payload(text: Column) -> Column:
    """Parse text into a struct for ``is_object``, ``is_dead`` and ``reading_fields``.

    A present field that does not fit its type gives NULL for that field.
    """
    wrapped = F.concat(F.lit('{"readings":['), text, F.lit('],"complete":true}'))
    return F.from_json(wrapped, _PARSE_SCHEMA, _PARSE_OPTIONS)


def is_object(parsed: Column) -> Column:
    """Whether the text was exactly one JSON object; never NULL."""
    readings = parsed.getField("readings")
    one = (F.size(readings) == 1) & F.get(readings, F.lit(0)).isNotNull() & parsed.getField("complete")
    return F.coalesce(one, F.lit(False))


def is_dead(parsed: Column) -> Column:
    """A message the ingest cannot use: empty, not one JSON object, or a mistyped field."""
    return ~is_object(parsed) | parsed.getField(CORRUPT_FIELD).isNotNull()


def is_dead_compat(text: Column) -> Column:
    """The original routing: only an empty or NULL payload is dead."""
    return F.coalesce(F.octet_length(text) == 0, F.lit(True))


def reading_fields(parsed: Column) -> list[Column]:
    """The eight reading fields as top-level columns, all NULL unless the text was one object."""
    reading = F.when(is_object(parsed), F.get(parsed.getField("readings"), F.lit(0)))
    return [reading.getField(name).alias(name) for name in READING_FIELDS]


def encode_reading(pattern: str = EVENT_TIME_PATTERN) -> Column:
    """One reading row as wire JSON: the eight keys, event time as UTC text.

    NULL fields are written as JSON null; NaN and infinite numbers as the
    JSON tokens NaN and Infinity, which the parser reads back.
    """
    fields = [
        F.col(name) for name in READING_FIELDS if name != "event_time"
    ] + [format_event_time("event_time", pattern).alias("event_time")]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
