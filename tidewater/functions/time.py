"""Event time and processing time columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}


def event_time(epoch: Column, unit: str = "ms", truncate: str | None = None) -> Column:
    """Epoch number in ``unit`` (``s``, ``ms`` or ``us``) to a timestamp, optionally truncated
    down (``second``, ``minute``, ``hour``, ``day``)."""
    ts = _UNITS[unit](epoch)
    return F.date_trunc(truncate, ts) if truncate else ts


def processing_time() -> Column:
    """The wall-clock time the job handles the rows; fixed within one query or micro-batch."""
    return F.current_timestamp()


def epoch_ms(ts: Column) -> Column:
    """Timestamp back to epoch milliseconds."""
    return F.unix_millis(ts)
