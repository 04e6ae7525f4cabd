"""The final status of every order on a stream.

The first creation and the first payment of each order are an aggregate in Spark's state store.
Each batch gets the orders that changed, judges those that no event can change any more,
and remembers the others for the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans.orders import PAY_DEADLINE_S, PAY_WAIT_S
from tidewater.streaming.carried import Hold, Tables, latest, start_carrying

WAITING = "order_id long, created long, paid long"
STATUS = "order_id long, status string, create_time long, pay_time long"


def start_order_status(events: DataFrame, out: str, checkpoint: str, delay: int = 120, deadline: int = PAY_DEADLINE_S,
                       wait: int = PAY_WAIT_S, trigger: dict | None = None):
    """Start order events into ``status`` below ``out``: paid, paid late, unpaid or paid without creation.

    Events are at most ``delay`` seconds behind the newest one of an earlier batch. An
    order is given up as alone when its other event is not there after ``wait`` seconds.
    """
    def first(kind: str):
        return F.min(F.when(F.col("event_type") == kind, F.col("event_time")))

    orders = events.groupBy("order_id").agg(first("create").alias("created"), first("pay").alias("paid"), F.max("event_time").alias("newest"))

    def step(changed: DataFrame, known: Tables, hold: Hold) -> tuple[Tables, Tables]:
        old = latest(known["clock"])
        new = max(t for t in (old, changed.agg(F.max("newest")).first()[0]) if t is not None)
        both = (known["waiting"].join(changed, "order_id", "left_anti").unionByName(changed.drop("newest"))
                .withColumn("apart", F.abs(F.col("paid") - F.col("created"))))

        def status(name, created, paid, final):
            return F.struct(F.lit(name).alias("status") if isinstance(name, str) else name.alias("status"),
                            created.cast("long").alias("create_time"), paid.cast("long").alias("pay_time"), final.alias("final"))

        created, paid, none = F.col("created"), F.col("paid"), F.lit(None)
        together = status(F.when(F.col("apart") <= deadline, "paid").otherwise("paid_late"), created, paid, F.greatest(created, paid))
        alone = F.filter(F.array(status("unpaid", created, none, created + wait), status("pay_without_create", none, paid, paid + wait)),
                         lambda s: s["final"].isNotNull())
        judged = both.withColumn("all", F.when(F.col("apart") <= wait, F.array(together)).otherwise(alone))
        done = new - delay - 1  # no event up to here is still to come
        given = judged.select("order_id", F.explode("all").alias("s")).select("order_id", "s.*").where(F.col("final") <= done)
        if old is not None:
            given = given.where(F.col("final") > old - delay - 1)
        waiting = judged.where(F.exists("all", lambda s: s["final"] > done))
        clock = changed.sparkSession.range(1).select(F.lit(new).cast("long").alias("newest"))
        return {"status": given.drop("final")}, {"waiting": waiting, "clock": clock}

    return start_carrying(orders, step, {"waiting": WAITING, "clock": "newest long"}, out, checkpoint, "update", trigger=trigger)
