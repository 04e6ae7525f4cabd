"""Messages routed by a second stream, whichever of the two is ahead.

A message waits until the control stream has passed its time. So a control stream has
to say something now and then; repeating what is in force is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import joins
from tidewater.streaming.carried import Hold, Tables, start_carrying
from tidewater.streaming.jobs import END_S


def start_routing(messages: DataFrame, switches: DataFrame, route: Column, out: str, checkpoint: str, delay: int = 0,
                  messages_delay: int = 3_600_000, trigger: dict | None = None):
    """Start ``messages`` (msg_offset, payload and time ``ms``) into a folder for each route below ``out``/``routed``.

    ``switches`` have ``ms``, ``seq`` and ``mode``; the latest one up to a message's time counts. ``route`` turns
    the column ``mode`` into the route's name. Over batches, switches are at most ``delay`` ms out of order and
    messages ``messages_delay`` ms; switches that no message can need any more are forgotten.
    """
    end = END_S * 1000
    both = (messages.select(F.lit(True).alias("message"), "msg_offset", "payload", "ms")
            .unionByName(switches.select(F.lit(False).alias("message"), "ms", "seq", "mode"), allowMissingColumns=True))

    def step(rows: DataFrame, known: Tables, hold: Hold) -> tuple[Tables, Tables]:
        control = known["switches"].unionByName(rows.where("not message").select("ms", "seq", "mode"))
        newest = control.agg(F.max("ms")).first()[0]
        # Switches up to here are all known.
        done = None if newest is None else newest - delay - 1
        waiting = known["messages"].unionByName(rows.where("message").select("msg_offset", "payload", "ms")).where(F.col("ms") < end)
        ready = waiting.where(F.col("ms") <= F.lit(done))
        passed = control.where(F.col("ms") <= F.lit(done))
        routed = joins.as_of_join(ready, "ms", joins.as_of_ranges(passed, "ms", "seq", "mode"), "mode", 3_600_000)
        # Messages after this one's time are still to come, so it keeps the switch in force then and all later ones.
        read = known["read"].unionByName(rows.where("message").select("ms")).agg(F.max("ms").alias("ms"))
        last = read.first()[0]
        since = None if None in (done, last) else min(done, last - messages_delay - 1)
        in_force = control.where(F.col("ms") <= F.lit(since)).agg(F.max_by(F.struct("ms", "seq", "mode"), F.struct("ms", "seq")).alias("s"))
        later = control.where(F.coalesce(F.col("ms") > F.lit(since), F.lit(True)))
        return ({"routed": routed.select("msg_offset", "payload", route.alias("route"))},
                {"messages": waiting.where(F.coalesce(F.col("ms") > F.lit(done), F.lit(True))), "read": read,
                 "switches": in_force.where("s is not null").select("s.*").unionByName(later)})

    memory = {"messages": "msg_offset long, payload string, ms long", "switches": "ms long, seq long, mode string", "read": "ms long"}
    return start_carrying(both, step, memory, out, checkpoint, by={"routed": "route"}, trigger=trigger)
