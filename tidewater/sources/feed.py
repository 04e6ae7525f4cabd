"""Parse the raw multi-format sensor feed into typed readings, quarantining bad payloads.

Topics carry the same reading in three encodings:

* ``sensor-csv``  -- ``id,ts_ms,vc``
* ``sensor-text`` -- ``id ts_ms vc`` separated by runs of spaces or tabs
* ``sensor-json`` -- ``{"id": .., "ts": .., "vc": ..}``, keys in any order, extra keys ignored

A payload parses when it has exactly the three fields, a non-empty id, a time
that is an integer within bigint and a level that is an integer within int (an
optional sign, no fraction, exponent, unit or text). Everything is plain column
work in the JVM: split, regular expressions, ``try_cast`` and ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WS_CHARS = " \t\r\n"
_INT = "^[+-]?[0-9]+\\z"

_JSON_TYPED = T.StructType([T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()),
                            T.StructField("vc", T.IntegerType())])


def _trim(c: Column) -> Column:
    """Strip spaces, tabs, carriage returns and newlines from both ends."""
    return F.trim(c, F.lit(_WS_CHARS))


def _strict_long(c: Column) -> Column:
    return F.when(c.rlike(_INT), c.try_cast("bigint"))


def _strict_int(c: Column) -> Column:
    return F.when(c.rlike(_INT), c.try_cast("int"))


def _from_fields(fields: Column) -> Column:
    """Struct (id, ts, vc) from an array of exactly three raw fields, else null fields."""
    ok = F.size(fields) == 3
    sid, ts, vc = (_trim(fields[i]) for i in range(3))
    return F.struct(F.when(ok & (F.length(sid) > 0), sid).alias("id"), F.when(ok, _strict_long(ts)).alias("ts"),
                    F.when(ok, _strict_int(vc)).alias("vc"))


def parse_csv(payload: Column) -> Column:
    return _from_fields(F.split(payload, ",", -1))


def parse_text(payload: Column) -> Column:
    trimmed = _trim(payload)
    fields = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t]+", -1))
    return _from_fields(fields)


def parse_json(payload: Column) -> Column:
    typed = F.from_json(payload, _JSON_TYPED, {"mode": "PERMISSIVE"})
    # A parser stops at the end of a value. Only a payload that is one whole value
    # leaves both an array and an object around it intact.
    alone = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))).isNotNull()
    inside = F.try_parse_json(F.concat(F.lit('{"payload":'), payload, F.lit("}")))
    is_text = F.schema_of_variant(F.try_variant_get(inside, "$.payload.id", "variant")) == "STRING"
    sid = F.when(alone & is_text & (F.length(typed["id"]) > 0), typed["id"])
    return F.struct(sid.alias("id"), typed["ts"].alias("ts"), typed["vc"].alias("vc"))


def parse_payload(topic: Column, payload: Column) -> Column:
    """Struct ``(id, ts, vc)`` parsed by topic; any field is null when the payload is bad."""
    empty = F.struct(F.lit(None).cast("string").alias("id"), F.lit(None).cast("long").alias("ts"),
                     F.lit(None).cast("int").alias("vc"))
    return (F.when(payload.isNull(), empty)
            .when(topic == "sensor-csv", parse_csv(payload))
            .when(topic == "sensor-text", parse_text(payload))
            .when(topic == "sensor-json", parse_json(payload))
            .otherwise(empty))


def classify(feed: DataFrame) -> DataFrame:
    """The feed with ``parsed`` (id, ts, vc) and ``ok`` columns added."""
    parsed = parse_payload(F.col("topic"), F.col("payload"))
    # The parse goes through a one-element explode: a filter on its fields cannot be
    # pushed below a generator, so each payload is parsed once, inside one code-generated
    # projection, instead of once per field the filter reads.
    out = feed.select("*", F.explode(F.array(parsed)).alias("parsed"))
    ok = F.col("parsed.id").isNotNull() & F.col("parsed.ts").isNotNull() & F.col("parsed.vc").isNotNull()
    return out.withColumn("ok", ok)


def parsed_readings(classified: DataFrame) -> DataFrame:
    """Typed readings of the messages that parse: msg_offset, topic, sensor_id, ts_ms, vc."""
    return classified.where(F.col("ok")).select(
        "msg_offset", "topic", F.col("parsed.id").alias("sensor_id"), F.col("parsed.ts").alias("ts_ms"),
        F.col("parsed.vc").alias("vc"))


def quarantined(classified: DataFrame) -> DataFrame:
    """The messages that do not parse, as they arrived: msg_offset, topic, payload."""
    return classified.where(~F.col("ok")).select("msg_offset", "topic", "payload")


def well_formed_csv(payload: Column) -> Column:
    """Struct (id, ts, vc) of a CSV payload of three fields with no spaces, else null fields."""
    fields = F.split(payload, ",", -1)
    ok = (F.size(fields) == 3) & ~payload.rlike("[ \\t\\r\\n]")
    sid = F.when(ok & (F.length(fields[0]) > 0), fields[0])
    return F.struct(sid.alias("id"), F.when(ok, _strict_long(fields[1])).alias("ts"),
                    F.when(ok, _strict_int(fields[2])).alias("vc"))


def relay_value(payload: Column, sensor: str) -> Column:
    """``'<sensor>,<ts>,<vc>'`` when a CSV payload is exactly that sensor's well-formed reading:
    three fields, the first equal to ``sensor``, the others integers after trimming spaces."""
    fields = F.split(payload, ",", -1)
    ts = _strict_long(F.trim(fields[1]))
    vc = _strict_int(F.trim(fields[2]))
    ok = (F.size(fields) == 3) & (fields[0] == F.lit(sensor)) & ts.isNotNull() & vc.isNotNull()
    return F.when(ok, F.concat_ws(",", F.lit(sensor), ts.cast("string"), vc.cast("string")))
