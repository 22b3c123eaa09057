"""Different animals served in the days up to each run date, from one stored sketch per date and type.

Sketches merge, so a new run date adds its own and no earlier line is read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.feeds import clean_feed, landed_dates
from starmart.sources.warehouse import TableStore

SKETCHES = "animal_sketches"
LOG_REGISTERS = 14  # standard error 0.7 %; up to 2,000 ids are counted almost exactly


def stored_dates(store: TableStore) -> set[dt.date]:
    """Run dates whose sketches are stored."""
    return set(landed_dates(store.spark, store.handoff_path(SKETCHES)))


def store_sketches(store: TableStore, rows: DataFrame, days: Sequence[dt.date]) -> None:
    """Store the sketches of the run dates ``days``, whose raw lines are ``rows``; a date loaded again is replaced."""
    sketch = F.hll_sketch_agg("animal_id", F.lit(LOG_REGISTERS)).alias("animals")
    store.write_handoffs(SKETCHES, clean_feed(rows).groupBy("ds", "animal_type").agg(sketch), days)


def animals_in_window(store: TableStore, days: int = 7) -> DataFrame:
    """Per run date and animal type, the estimated animals served on that date and the ``days - 1`` before it."""
    sketches = store.read_handoff(SKETCHES, schema="animal_type string, animals binary, ds date")
    counted_on = F.explode(F.sequence("ds", F.date_add("ds", days - 1)))
    spread = sketches.select("animal_type", "animals", counted_on.alias("ds"))
    served = spread.join(sketches.select("ds").distinct(), "ds")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("animals")).cast("double")
    return served.groupBy("ds", "animal_type").agg(estimate.alias("animal_estimate"))
