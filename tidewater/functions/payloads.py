"""Row payloads as JSON or delimited text, and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_encode(fields: Sequence[tuple[str, Column]]) -> Column:
    """Compact JSON object with the given keys in order; null fields are left out and
    non-ASCII text is kept as is."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields]))


def reading_json(sensor_id: Column, ts_ms: Column, vc: Column) -> Column:
    """A reading as ``{"id": .., "ts": .., "vc": ..}``."""
    return json_encode([("id", sensor_id), ("ts", ts_ms), ("vc", vc)])


def json_decode(payload: Column, schema: T.StructType) -> Column:
    """JSON payloads to a typed struct (null where the payload is not a JSON object)."""
    return F.from_json(payload, schema, {"mode": "PERMISSIVE"})


def json_field(payload: Column, path: str) -> Column:
    """One field of a JSON payload as a string, e.g. ``$.id``."""
    return F.get_json_object(payload, path)


def delimited(cols: Sequence[Column], sep: str = ",") -> Column:
    """Fields joined by ``sep`` with no quoting; a null field becomes the empty string."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
