"""Topic messages: decode, parse, route, repair event times, encode.

These work on any DataFrame with the topic's columns, batch or streaming, so
the streaming ingest, batch replays and tests share one definition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.config import EVENT_TIME_PATTERN, LOOKBACK_MINUTES
from roadflow.functions.time import parse_event_time, utc_date, with_fallback
from roadflow.functions.validity import is_valid, is_valid_reading
from roadflow.functions.wire import (
    decode_value,
    encode_reading,
    is_dead,
    is_dead_compat,
    is_object,
    parse_payload,
    reading_fields,
)
from roadflow.schemas import RAW_COLUMNS

_PARSED = "_parsed"
_TEXT = "_text"


def with_parsed(messages: DataFrame) -> DataFrame:
    """Add the decoded text and its parsed struct.

    The struct comes out of a generator, which filters and projections cannot be
    merged into, so each message is parsed once whatever they ask of it.
    """
    texts = messages.withColumn(_TEXT, decode_value("value"))
    return texts.select("*", F.explode_outer(F.array(parse_payload(F.col(_TEXT)))).alias(_PARSED))


def _dead(compat: bool) -> Column:
    return is_dead_compat(F.col(_TEXT)) if compat else is_dead(F.col(_PARSED))


def parse_messages(messages: DataFrame, compat: bool = False) -> DataFrame:
    """Parsed reading fields of every message that is not dead, with its position.

    ``event_time`` stays the payload's text. With ``compat`` only NULL or
    empty payloads are dead; malformed text gives a row of NULLs and a
    mistyped field a NULL in that field, as older raw layers hold.
    """
    parsed = with_parsed(messages)
    return parsed.where(~_dead(compat)).select(
        "partition", "offset", *reading_fields(F.col(_PARSED))
    )


def dead_letters(messages: DataFrame, compat: bool = False) -> DataFrame:
    """The original text of every message that cannot be parsed, untrimmed."""
    parsed = with_parsed(messages)
    return parsed.where(_dead(compat)).select(F.col(_TEXT).alias("raw_value"))


#: Causes of a dead letter, in the order they are tested and reported.
DEAD_LETTER_CAUSES = ("tombstone", "blank", "mistyped_field", "not_an_object", "malformed")

def dead_letter_cause() -> Column:
    """Why a dead message could not be used; to be applied to ``with_parsed`` rows.

    ``tombstone``: no payload. ``blank``: a payload of no bytes or only
    whitespace. ``mistyped_field``: one JSON object whose reading fields do
    not all fit their types. ``not_an_object``: standard JSON that is not an
    object (an array, a string, a number). ``malformed``: anything else, such
    as plain text, JSON cut short, or an object with more text after it.
    """
    text = F.col(_TEXT)
    listed = F.concat(F.lit("["), text, F.lit("]"))  # the parser ignores what follows the first value
    return (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~text.rlike(r"[^ \t\r\n]"), F.lit("blank"))
        .when(is_object(F.col(_PARSED)), F.lit("mistyped_field"))
        .when(F.try_parse_json(listed).isNotNull() & (F.json_array_length(listed) == 1), F.lit("not_an_object"))
        .otherwise(F.lit("malformed"))
    )


def dead_letter_causes(messages: DataFrame) -> DataFrame:
    """Dead letters counted by cause: messages and payload bytes, one row per cause.

    Every cause has a row, zero when none occurred, and the messages add up
    to the dead letters of the same topic. One pass: conditional counts are
    partial aggregates on every task, merged into a single row, then
    unpivoted.
    """
    dead = with_parsed(messages).where(_dead(False))
    cause = dead_letter_cause()
    size = F.coalesce(F.octet_length("value"), F.lit(0))
    totals = dead.agg(
        *[F.count_if(cause == name).alias(f"{name}_n") for name in DEAD_LETTER_CAUSES],
        *[F.sum(F.when(cause == name, size).otherwise(0)).alias(f"{name}_b") for name in DEAD_LETTER_CAUSES],
    )
    triples = ", ".join(
        f"'{name}', `{name}_n`, coalesce(`{name}_b`, 0)" for name in DEAD_LETTER_CAUSES
    )
    return totals.selectExpr(
        f"stack({len(DEAD_LETTER_CAUSES)}, {triples}) as (cause, messages, payload_bytes)"
    ).select(
        "cause",
        F.col("messages").cast("bigint").alias("messages"),
        F.col("payload_bytes").cast("bigint").alias("payload_bytes"),
    )


def repair_event_time(
    parsed: DataFrame,
    pattern: str = EVENT_TIME_PATTERN,
    fallback: _dt.datetime | str | None = None,
) -> DataFrame:
    """Parse text event times; unreadable or missing ones become the fallback time.

    ``fallback`` None means processing time, as the live ingest uses.
    """
    ts = with_fallback(parse_event_time("event_time", pattern), fallback)
    return parsed.select(
        "partition",
        "offset",
        F.col("event_time").alias("event_time_text"),
        ts.alias("event_time"),
    ).withColumn("dt", utc_date("event_time"))


def landed_readings(
    messages: DataFrame,
    pattern: str = EVENT_TIME_PATTERN,
    fallback: _dt.datetime | str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Readings as the ingest lands them: parsed, event time repaired, dated."""
    parsed = with_parsed(messages).where(~_dead(compat)).select(*reading_fields(F.col(_PARSED)))
    ts = with_fallback(parse_event_time("event_time", pattern), fallback)
    return parsed.withColumn("event_time", ts).withColumn("dt", utc_date("event_time")).select(
        *RAW_COLUMNS
    )


def sample_topic(messages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest messages by broker time, partition and offset, decoded.

    Every message counts, whatever its payload. Planned as one sorted take,
    so no task holds more than ``n`` rows.
    """
    return (
        messages.select(
            "partition", "offset", "timestamp", decode_value("value").alias("json_value")
        )
        .orderBy("timestamp", "partition", "offset")
        .limit(n)
    )


def encode_readings(readings: DataFrame, pattern: str = EVENT_TIME_PATTERN) -> DataFrame:
    """Each reading as one keyless wire message (``value`` text), repeats kept."""
    return readings.select(encode_reading(pattern).alias("value"))


def timed_readings(
    messages: DataFrame,
    lateness_minutes: int = LOOKBACK_MINUTES,
    pattern: str = EVENT_TIME_PATTERN,
) -> DataFrame:
    """Valid readings with ``is_late``: whether they reached the topic too late.

    Event times must match the pattern exactly (no fallback). A reading is late
    when broker time minus event time exceeds ``lateness_minutes``; one stamped
    after its broker time is not late.
    """
    parsed = with_parsed(messages).where(~_dead(False)).select(
        "timestamp", *reading_fields(F.col(_PARSED))
    )
    timed = parsed.withColumn("event_time", parse_event_time("event_time", pattern)).where(is_valid())
    delay = F.unix_micros("timestamp") - F.unix_micros("event_time")
    return timed.withColumn("is_late", delay > F.lit(int(lateness_minutes) * 60_000_000)).drop("timestamp")


def late_readings(
    messages: DataFrame,
    lateness_minutes: int = LOOKBACK_MINUTES,
    pattern: str = EVENT_TIME_PATTERN,
) -> DataFrame:
    """``timed_readings`` counted per event date, and how many of them were late."""
    valid = timed_readings(messages, lateness_minutes, pattern).withColumn("dt", utc_date("event_time"))
    return valid.groupBy("dt").agg(F.count(F.lit(1)).alias("reading_count"), F.count_if("is_late").alias("late_count"))


def topic_audit(messages: DataFrame) -> DataFrame:
    """Reconcile every topic partition with what the ingest makes of its messages.

    Per (topic, partition): messages, first and last offset, offsets without a
    message, dead letters, landed readings that break a validity rule, and
    messages that repeat the bytes of an earlier one in any partition of the
    topic (by timestamp, partition and offset). Only readings with a sensor and
    an event time can be repeats; an unreadable event time breaks no rule.

    Counts of every kind are summed on each task. Repeats are not matched pair by
    pair: all copies of a payload are counted, less the one that came first.
    """
    parsed = with_parsed(messages).select(
        "topic", "partition", "offset", "timestamp", "value", _dead(False).alias("is_dead"), *reading_fields(F.col(_PARSED))
    )
    can_repeat = ~F.col("is_dead") & F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
    breaks_rule = ~is_valid_reading(F.lit(True))
    parsed = parsed.select("topic", "partition", "offset", "timestamp", "value", "is_dead", can_repeat.alias("can_repeat"), breaks_rule.alias("breaks_rule"))
    counts = parsed.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if("is_dead").alias("dead_count"),
        F.count_if(~F.col("is_dead") & F.col("breaks_rule")).alias("rejected_count"),
        F.count_if("can_repeat").alias("can_repeat"),
    )
    payload = parsed.where("can_repeat").groupBy("topic", F.sha2("value", 256).alias("payload"))
    firsts = payload.agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
    firsts = firsts.groupBy(F.col("topic").alias("of_topic"), F.col("first.partition").alias("of_partition")).agg(F.count(F.lit(1)).alias("firsts"))
    same = F.col("topic").eqNullSafe(F.col("of_topic")) & F.col("partition").eqNullSafe(F.col("of_partition"))
    return counts.join(firsts, same, "left").select(
        "topic",
        "partition",
        "message_count",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("message_count")).alias("missing_count"),
        "dead_count",
        "rejected_count",
        (F.col("can_repeat") - F.coalesce("firsts", F.lit(0))).alias("resent_count"),
    )
