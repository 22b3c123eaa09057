"""Running outcome totals kept up to date run by run, with a record of what late events changed.

Two stored tables carry the state: the events counted so far and one row per changed total.
A run reads its own lines, the digests of the stored events of the days it serves and the
totals (a row per day and outcome type). It adds rows only for days from its earliest new
event on; earlier totals stay as they were written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import parse_date, parse_timestamp
from starmart.operators.star import DIGEST, tuple_digest
from starmart.plans.history import EVENT_KEY
from starmart.session import written
from starmart.sources.feeds import clean_feed
from starmart.sources.warehouse import TableStore

EVENTS, TOTALS = "counted_events", "running_totals"
TOTALS_SCHEMA = (
    "day date, outcome_type string, daily_total bigint, cumulative_total bigint, "
    "first_total bigint, last_restated date, run bigint"
)


class RunningTotals:
    """The totals and counted events in a ``TableStore``."""

    def __init__(self, store: TableStore):
        self.store = store

    def started(self) -> bool:
        return self.store.exists(TOTALS)

    def current(self) -> DataFrame:
        """Per day and outcome type: daily_total, cumulative_total, first_total and last_restated.

        first_total is the cumulative total as first published; last_restated is the last
        run date that changed it afterwards, null if none did.
        """
        if not self.started():
            return self.store.spark.createDataFrame([], TOTALS_SCHEMA).drop("run")
        values = ["daily_total", "cumulative_total", "first_total", "last_restated"]
        newest = F.max_by(F.struct(*values), "run").alias("now")
        return self.store.read(TOTALS).groupBy("day", "outcome_type").agg(newest).select("day", "outcome_type", "now.*")

    def add(self, rows: DataFrame, ds: dt.date | None = None) -> None:
        """Count the events of raw feed lines that no earlier run counted, as the run of date ``ds``.

        Without ``ds`` the lines are history from before the first run. Lines served again,
        edited colours or subtypes and reruns change nothing.
        """
        lines = clean_feed(rows).withColumns({"ts": parse_timestamp("datetime"), "dob": parse_date("date_of_birth")})
        # Times are tested after the write: a filter would move before the spreading of the lines and parse them there.
        events = written(lines.select(*EVENT_KEY).distinct(), "served-events").where("ts IS NOT NULL")
        new = events.select("*", F.to_date("ts").alias("day"), *tuple_digest(EVENT_KEY))
        with self.store.run():
            if self.store.exists(EVENTS):
                # One row per served day. Late events may be years old, but the days between are not served.
                days = F.broadcast(new.select("day").distinct())
                known = self.store.read(EVENTS).select("day", *DIGEST).join(days, "day", "left_semi")
                new = written(new.join(known, ["day", *DIGEST], "left_anti").select(new.columns), "new-events")
            self.store.append(EVENTS, new)
            self.store.append(TOTALS, self._changed(new, ds).withColumn("run", F.lit(self.store.version()).cast("long")))

    def _changed(self, new: DataFrame, ds: dt.date | None) -> DataFrame:
        added = new.groupBy("day", "outcome_type").agg(F.count("*").alias("added"))
        before = self.current().withColumn("added", F.lit(0).cast("long"))
        both = before.unionByName(added, allowMissingColumns=True).groupBy("day", "outcome_type").agg(
            (F.coalesce(F.sum("daily_total"), F.lit(0)) + F.sum("added")).alias("daily_total"),
            F.sum("added").alias("added"),
            F.max("first_total").alias("first_total"),
        )
        # One row per day of an outcome type, so its whole history is a small window.
        of_type = Window.partitionBy("outcome_type")
        both = both.withColumn("from_day", F.min(F.when(F.col("added") > 0, F.col("day"))).over(of_type))
        both = both.withColumn("cumulative_total", F.sum("daily_total").over(of_type.orderBy("day")))
        return both.where("day >= from_day").select(
            "day",
            "outcome_type",
            "daily_total",
            "cumulative_total",
            F.coalesce("first_total", "cumulative_total").alias("first_total"),
            F.when(F.col("first_total").isNotNull(), F.lit(ds).cast("date")).alias("last_restated"),
        )
