"""Approximate dashboard figures over the whole export.

Exact distinct counts cost a second shuffle of every distinct value; these
use HyperLogLog sketches, which merge map-side, so each group ships a fixed-size sketch instead of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import parse_timestamp
from starmart.functions.cleaning import word
from starmart.sources.feeds import clean_feed

LOG_REGISTERS = 15  # animals: standard error 0.5 %; up to 4,000 ids are counted almost exactly
MONTHS_RSD = 0.007  # keeps the wanted 3 % above four standard deviations


def approx_animals_per_type(raw: DataFrame) -> DataFrame:
    """Estimated distinct non-null animal ids per animal type (null type is a group)."""
    sketch = F.hll_sketch_agg("animal_id", F.lit(LOG_REGISTERS))
    return clean_feed(raw).groupBy("animal_type").agg(F.hll_sketch_estimate(sketch).cast("double").alias("animal_estimate"))


def approx_top_months(raw: DataFrame, k: int = 5, rsd: float = MONTHS_RSD) -> DataFrame:
    """Estimated top-k month names by distinct (event time, monthyear) pairs.

    A pair with null parts still counts as a value, as in the exact report.
    """
    r = clean_feed(raw)
    pair = F.struct(parse_timestamp("datetime").alias("ts"), F.col("monthyear"))
    per_month = r.groupBy(word("monthyear", 0).alias("month_name")).agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("outcome_estimate")
    )
    return per_month.orderBy(F.desc("outcome_estimate"), F.asc_nulls_last("month_name")).limit(k)
