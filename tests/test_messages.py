"""Routing and parsing of topic messages, on hand-built payloads.

The payloads below are made up for the test; each exercises one routing rule.
"""

from __future__ import annotations

import datetime as _dt
import math

import pytest

from roadflow.operators import messages
from roadflow.plans import tables
from roadflow.schemas import TOPIC_MESSAGE

FALLBACK = _dt.datetime(1970, 1, 1)

GOOD = (
    '{"sensor_id": "s1", "road_id": "r1", "road_type": "avenue", "zone": "center", '
    '"vehicle_count": 12, "average_speed": 40.5, "occupancy_rate": 30.0, '
    '"event_time": "2025-10-20 07:30:15"}'
)

# (payload bytes or None, dead?, expected fields when landed)
CASES = [
    (None, True, None),
    (b"", True, None),
    (b"[]", True, None),
    (b"not json at all", True, None),
    (b'{"sensor_id": "s1", "road_id"', True, None),
    (GOOD.replace("12", '"12"').encode(), True, None),
    (GOOD.replace("12", "12.5").encode(), True, None),
    (GOOD.replace("12", "3000000000").encode(), True, None),
    (GOOD.encode() + b" junk", True, None),
    (GOOD.encode() * 2, True, None),
    (GOOD.encode() + b",", True, None),
    (GOOD.encode() + b"," + GOOD.encode(), True, None),
    (GOOD.encode() + b"]", True, None),
    (b" \n", True, None),
    (GOOD.encode() + b"\n ", False, {"vehicle_count": 12}),
    (GOOD.encode(), False, {"vehicle_count": 12, "event_time": _dt.datetime(2025, 10, 20, 7, 30, 15)}),
    (b"{}", False, {"sensor_id": None, "event_time": FALLBACK}),
    (GOOD.replace('"zone"', '"Zone"').encode(), False, {"zone": None}),
    (GOOD.replace("}", ', "note": "' + "x" * 5000 + '"}').encode(), False, {"zone": "center"}),
    (GOOD.replace("40.5", "NaN").encode(), False, {"average_speed": "nan"}),
    (GOOD.replace("40.5", "Infinity").encode(), False, {"average_speed": math.inf}),
    (GOOD.replace('"2025-10-20 07:30:15"', "null").encode(), False, {"event_time": FALLBACK}),
    (GOOD.replace("2025-10-20 07:30:15", "2025-10-20T07:30:15Z").encode(), False, {"event_time": FALLBACK}),
    (GOOD.replace("07:30:15", "07:30:15.250").encode(), False, {"event_time": FALLBACK}),
    (GOOD.replace('"center"', '"marché"').encode("utf-8"), False, {"zone": "marché"}),
    (GOOD.replace('"center"', '"march\\u00e9"').encode(), False, {"zone": "marché"}),
    (GOOD.replace('"occupancy_rate": 30.0', '"occupancy_rate": null').encode(), False, {"occupancy_rate": None}),
]


@pytest.fixture(scope="module")
def topic(spark):
    rows = [
        (None, value, "traffic-events", 0, i, _dt.datetime(2025, 10, 20, 8, 0, i), 0)
        for i, (value, _, _) in enumerate(CASES)
    ]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def test_dead_letters_keep_the_text_of_each_unusable_message(topic):
    got = sorted((r.raw_value is None, r.raw_value or "") for r in messages.dead_letters(topic).collect())
    want = sorted(
        (value is None, (value or b"").decode("utf-8")) for value, dead, _ in CASES if dead
    )
    assert got == want


def test_landed_readings_follow_the_parsing_rules(topic):
    landed = messages.landed_readings(topic, fallback=FALLBACK).collect()
    expected = [fields for _, dead, fields in CASES if not dead]
    assert len(landed) == len(expected)
    parsed = messages.parse_messages(topic).orderBy("offset").collect()
    offsets = [i for i, (_, dead, _) in enumerate(CASES) if not dead]
    assert [r.offset for r in parsed] == offsets
    landed_by_offset = dict(
        zip(offsets, messages.landed_readings(topic.orderBy("offset"), fallback=FALLBACK).collect())
    )
    for offset in offsets:
        row = landed_by_offset[offset].asDict()
        for name, want in CASES[offset][2].items():
            got = row[name]
            if want == "nan":
                assert isinstance(got, float) and math.isnan(got), (offset, name, got)
            else:
                assert got == want, (offset, name, got, want)
        assert row["dt"] == (row["event_time"].date() if row["event_time"] else None)


def test_compat_routing_only_drops_empty_payloads(topic):
    compat_dead = messages.dead_letters(topic, compat=True).count()
    assert compat_dead == 2
    rows = messages.parse_messages(topic, compat=True).collect()
    assert len(rows) == len(CASES) - 2
    for r in rows:
        text = CASES[r.offset][0]
        if text.startswith(GOOD.encode()[:-1]) and text.strip() != GOOD.encode() and b"note" not in text:
            assert set(r[2:]) == {None}, text
        if b'"vehicle_count": "12"' in text:
            assert r.vehicle_count is None and r.sensor_id == "s1"


def test_each_message_is_parsed_once(topic):
    plan = messages.landed_readings(topic)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_topic_audit_of_hand_built_partitions(spark):
    other = GOOD.replace("s1", "s2")
    sent = [
        # topic, partition, offset, second, payload
        ("a", 0, 5, 10, GOOD),
        ("a", 0, 9, 11, GOOD),
        ("a", 1, 3, 9, GOOD),
        ("a", 1, 4, 9, "{} {}"),
        ("a", 1, 5, 12, GOOD.replace("12,", "-1,")),
        ("a", 1, 6, 13, None),
        ("a", 1, 7, 14, "{}"),
        ("a", 1, 8, 15, "{}"),
        ("b", 0, 0, 1, GOOD),
        ("b", 0, 1, 1, other),
        ("b", 2, 1, 1, other),
        ("b", 2, 2, 1, GOOD.replace("2025-10-20 07:30:15", "soon")),
    ]
    rows = [(None, p and p.encode(), topic, part, offset, _dt.datetime(2025, 10, 20, 9, 0, s), 0) for topic, part, offset, s, p in sent]
    found = messages.topic_audit(spark.createDataFrame(rows[::-1], TOPIC_MESSAGE).repartition(3))
    assert sorted(map(tuple, found.collect())) == [
        ("a", 0, 2, 5, 9, 3, 0, 0, 2),
        ("a", 1, 6, 3, 8, 0, 2, 3, 0),
        ("b", 0, 2, 0, 1, 0, 0, 0, 0),
        ("b", 2, 2, 1, 2, 0, 0, 0, 1),
    ]


def test_topic_audit_adds_up_to_what_lands(spark, odd_dir):
    topic = tables.traffic_messages(spark, odd_dir)
    found = messages.topic_audit(topic).collect()
    assert sum(r.message_count - r.dead_count for r in found) == messages.landed_readings(topic).count()
    assert sum(r.message_count for r in found) == topic.count()


def test_encoded_readings_parse_back_to_the_same_fields(spark, topic):
    landed = messages.landed_readings(topic, fallback=FALLBACK)
    wire = messages.encode_readings(landed)
    again = spark.createDataFrame(
        [(None, r.value.encode("utf-8"), "t", 0, i, FALLBACK, 0) for i, r in enumerate(wire.collect())],
        TOPIC_MESSAGE,
    )
    assert messages.dead_letters(again).count() == 0
    back = messages.landed_readings(again, fallback=FALLBACK)
    assert landed.exceptAll(back).count() == 0 and back.exceptAll(landed).count() == 0


# Made-up payloads, one or more per dead-letter cause; the last one is usable.
CAUSE_CASES = [
    (None, "tombstone"),
    (b"", "blank"),
    (b" \t\r\n ", "blank"),
    (GOOD.replace("12", '"12"').encode(), "mistyped_field"),
    (GOOD.replace("12", "12.5").replace("40.5", "NaN").encode(), "mistyped_field"),
    (b'{"vehicle_count": "1", "x": NaN}', "mistyped_field"),
    (b"[]", "not_an_object"),
    (b'"text"', "not_an_object"),
    (b"12", "not_an_object"),
    (b"not json at all", "malformed"),
    (b'{"sensor_id": "s1", "road_id"', "malformed"),
    (b'{"a": 1,}', "malformed"),
    (GOOD.encode() + b" junk", "malformed"),
    (GOOD.encode() * 2, "malformed"),
    (GOOD.encode(), None),
]


def test_dead_letter_causes_of_hand_built_payloads(spark):
    rows = [
        (None, value, "traffic-events", 1, i, _dt.datetime(2025, 10, 20, 9, 0, i), 0)
        for i, (value, _) in enumerate(CAUSE_CASES)
    ]
    topic = spark.createDataFrame(rows, TOPIC_MESSAGE)
    got = {r.cause: (r.messages, r.payload_bytes) for r in messages.dead_letter_causes(topic).collect()}
    want = {name: (0, 0) for name in messages.DEAD_LETTER_CAUSES}
    for value, cause in CAUSE_CASES:
        if cause is not None:
            n, b = want[cause]
            want[cause] = (n + 1, b + len(value or b""))
    assert got == want


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_dead_letter_causes_add_up_to_the_dead_letters(spark, request, folder):
    topic = tables.traffic_messages(spark, request.getfixturevalue(folder))
    causes = messages.dead_letter_causes(topic).collect()
    assert [r.cause for r in causes] == list(messages.DEAD_LETTER_CAUSES)
    assert sum(r.messages for r in causes) == messages.dead_letters(topic).count()
    by_cause = {r.cause: r for r in causes}
    values = [r.value for r in topic.select("value").collect()]
    assert (by_cause["tombstone"].messages, by_cause["tombstone"].payload_bytes) == (
        sum(v is None for v in values),
        0,
    )
    # Jackson skips exactly these four whitespace bytes before the first token.
    blank = [bytes(v) for v in values if v is not None and set(bytes(v)) <= set(b" \t\r\n")]
    assert (by_cause["blank"].messages, by_cause["blank"].payload_bytes) == (
        len(blank),
        sum(len(v) for v in blank),
    )


def test_sample_topic_is_the_earliest_messages_in_broker_order(spark, odd_dir):
    topic = tables.traffic_messages(spark, odd_dir)
    got = [tuple(r) for r in messages.sample_topic(topic, 10).collect()]
    frame = topic.toPandas().sort_values(["timestamp", "partition", "offset"], kind="stable").head(10)
    want = [
        (
            int(r.partition),
            int(r.offset),
            r.timestamp.to_pydatetime(),
            None if r.value is None else bytes(r.value).decode("utf-8", errors="replace"),
        )
        for r in frame.itertuples()
    ]
    assert got == want
    assert len(got) == min(10, topic.count())


def _message(i, event_time, delay_minutes, speed="40.5"):
    """A made-up message whose broker time is ``delay_minutes`` after ``event_time``."""
    payload = GOOD.replace("2025-10-20 07:30:15", event_time).replace("40.5", speed)
    stamp = _dt.datetime.strptime(event_time[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S")
    broker = stamp + _dt.timedelta(minutes=delay_minutes)
    return (None, payload.encode(), "traffic-events", 0, i, broker, 0)


def test_late_readings_count_what_arrives_after_the_lookback(spark):
    rows = [
        _message(0, "2025-10-20 07:00:00", 1),
        _message(1, "2025-10-20 07:00:00", 60),  # exactly the lookback: not late
        _message(2, "2025-10-20 07:00:00", 60 + 1 / 60),  # one second more: late
        _message(3, "2025-10-20 23:50:00", 36 * 60),
        _message(4, "2025-10-20 23:50:00", 36 * 60),  # resent: counted again
        _message(5, "2025-10-21 08:00:00", -5),  # stamped after its broker time
        _message(6, "2025-10-21 08:00:00", 500, speed="-3.0"),  # invalid reading
        _message(7, "2025-10-21T08:00:00Z", 500),  # unreadable time: dropped
    ]
    topic = spark.createDataFrame(rows, TOPIC_MESSAGE)
    got = {r.dt: (r.reading_count, r.late_count) for r in messages.late_readings(topic).collect()}
    assert got == {_dt.date(2025, 10, 20): (5, 3), _dt.date(2025, 10, 21): (1, 0)}


def test_event_time_repair_reads_exact_times_and_falls_back_otherwise(spark):
    texts = [
        "2025-10-20 07:30:15",
        None,
        "2025-10-20T07:30:15Z",
        "2025-10-20T07:30:15",
        "2025-10-20 07:30:15.250",
        "2025-02-30 10:00:00",  # no such day
        "",
        "soon",
    ]
    rows = []
    for i, text in enumerate(texts):
        value = GOOD.replace('"2025-10-20 07:30:15"', "null" if text is None else f'"{text}"')
        rows.append((None, value.encode(), "traffic-events", 2, i, _dt.datetime(2025, 10, 20, 8, 0, 0), 0))
    rows.append((None, b'{"sensor_id": "s1"}', "traffic-events", 2, len(texts), _dt.datetime(2025, 10, 20, 8), 0))
    topic = spark.createDataFrame(rows, TOPIC_MESSAGE)
    repaired = messages.repair_event_time(messages.parse_messages(topic), fallback=FALLBACK)
    assert repaired.columns == ["partition", "offset", "event_time_text", "event_time", "dt"]
    got = {r.offset: (r.event_time_text, r.event_time, r.dt) for r in repaired.collect()}
    good = _dt.datetime(2025, 10, 20, 7, 30, 15)
    want = {i: (text, good if i == 0 else FALLBACK) for i, text in enumerate(texts)}
    want[len(texts)] = (None, FALLBACK)
    assert got == {i: (text, ts, ts.date()) for i, (text, ts) in want.items()}
