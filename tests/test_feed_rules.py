"""Which sensor messages parse. The payloads are made up for the test."""

from __future__ import annotations

import pytest

from tidewater.sources import feed

GOOD = ['{"id": "NaN", "ts": 1, "vc": 2}', '{"id": "Infinity", "ts": 1, "vc": 2}', ' {"vc": 2, "x": [1], "ts": 1, "id": "é"} ']
BAD = ['{"id": {"a": 1}, "ts": 1, "vc": 2}', '{"id": [1], "ts": 1, "vc": 2}', "{'id': 'a', 'ts': 1, 'vc': 2}",
       '{"id": "a", "ts": 1, "vc": 2} tail', '{"id": "a", "ts": 1, "vc": 2} {"id": "b"}', '{"id": "a", "ts": 1, "vc": 2}, {"id": "b"}',
       '{"id": "a", "ts": 1, "vc": 2}] [1', '{"id": "a", "ts": 1, "vc": 2}} {', '{"id": 5, "ts": 1, "vc": 2}', '{"id": true, "ts": 1, "vc": 2}',
       '{"id": "", "ts": 1, "vc": 2}', '{"id": null, "ts": 1, "vc": 2}', '{"id": "a", "ts": 1.5, "vc": 2}', '{"ts": 1, "vc": 2}', "[]", "", "nothing"]


@pytest.mark.parametrize("payloads, ok", [(GOOD, True), (BAD, False)])
def test_json_payloads(spark, payloads, ok):
    rows = spark.createDataFrame([(i, "sensor-json", p) for i, p in enumerate(payloads)], "msg_offset long, topic string, payload string")
    assert {r.payload: r.ok for r in feed.classify(rows).collect()} == dict.fromkeys(payloads, ok)


def test_relay_takes_no_line_break_after_a_number(spark):
    rows = spark.createDataFrame([("sensor_1,1, 2 ",), ("sensor_1,1,2\r",), ("sensor_1,1\n,2",)], "payload string")
    assert [r[0] for r in rows.select(feed.relay_value(rows.payload, "sensor_1")).collect()] == ["sensor_1,1,2", None, None]
