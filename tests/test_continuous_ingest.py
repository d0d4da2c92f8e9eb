"""An ingest that keeps running: other queries, time limits and failures."""

from __future__ import annotations

import threading
import time

import pytest

from roadflow.streaming.ingest import IngestSettings, await_ingest


def _query(spark, folder, name, fail=False):
    rows = spark.readStream.format("rate").option("rowsPerSecond", 5).load()

    def take(batch, number):
        if fail:
            raise ValueError("made to fail")

    return rows.writeStream.foreachBatch(take).option("checkpointLocation", f"{folder}/{name}").start()


def test_continuous_ingest_outlives_an_earlier_query(spark, scratch):
    _query(spark, scratch, "earlier").stop()
    queries = [_query(spark, scratch, name) for name in ("raw", "dead")]
    waiting = threading.Thread(target=await_ingest, args=(queries, IngestSettings("", "")))
    waiting.start()
    time.sleep(4)
    assert waiting.is_alive() and all(q.isActive for q in queries)
    queries[1].stop()
    waiting.join(30)
    assert not waiting.is_alive() and not queries[0].isActive


def test_timed_ingest_stops_both_queries(spark, scratch):
    queries = [_query(spark, scratch, name) for name in ("raw", "dead")]
    await_ingest(queries, IngestSettings("", "", run_seconds=2))
    assert not any(q.isActive for q in queries)


@pytest.mark.parametrize("bounded", [True, False])
def test_failure_stops_the_other_query_and_is_raised(spark, scratch, bounded):
    queries = [_query(spark, scratch, "raw"), _query(spark, scratch, "dead", fail=True)]
    with pytest.raises(Exception, match="made to fail"):
        await_ingest(queries, IngestSettings("", "", bounded=bounded))
    assert not any(q.isActive for q in queries)
