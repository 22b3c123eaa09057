"""Reports over the staged star.

The ``*_full`` reports read the star's tables. Each aggregates the narrow fact
before joining a dimension (Catalyst does not push aggregations below joins),
so joins see one row per distinct key rather than one per event.

The ``*_partial`` reports answer the same questions over the single-column
lookup fact (``match="partial"``) without materialising it. An event survives
the lookup joins exactly when its id, timestamp, outcome type, animal type and sex are all
present, and then yields nv(id) x nd(ts) x ns(sex) fact rows (animal variants of
its id, date rows of its timestamp, sex rows of its sex word). The reports
count with those multiplicities instead of emitting every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import age_in_years
from starmart.operators.aggregates import case_buckets, running_total, sort_rows, top_k
from starmart.session import freeze

# Age bands of the cat adoption report, in completed years at the outcome.
KITTEN, ADULT, SENIOR = "Kitten", "Adult", "Senior"


def age_band(age) -> "F.Column":
    """Kitten under 1 (negative ages included), Adult 1 to 10, Senior over 10; null stays null."""
    return case_buckets(
        age,
        [(KITTEN, age < 1), (ADULT, (age >= 1) & (age <= 10)), (SENIOR, age > 10)],
    )


# ---------------------------------------------------------------- full star


def animals_per_type(fact: DataFrame, type_dim: DataFrame) -> DataFrame:
    """Distinct animal-dimension keys per animal type (null type is a row)."""
    per_type = (
        fact.select("type_id", "animal_dim_key").distinct().groupBy("type_id").agg(
            F.count(F.lit(1)).alias("animal_count")
        )
    )
    return per_type.join(type_dim, "type_id").select("animal_type", "animal_count")


def multi_outcome_animals(fact: DataFrame, animal_dim: DataFrame) -> DataFrame:
    """Animal ids whose facts cover more than one distinct outcome key."""
    pairs = fact.select("animal_dim_key", "outcome_id").distinct()
    per_id = (
        pairs.join(animal_dim.select("animal_dim_key", "animal_id"), "animal_dim_key")
        .select("animal_id", "outcome_id")
        .distinct()
        .groupBy("animal_id")
        .agg(F.count(F.lit(1)).alias("outcome_count"))
    )
    return per_id.where(F.col("outcome_count") > 1)


def top_months(fact: DataFrame, date_dim: DataFrame, k: int = 5) -> DataFrame:
    """The k month names with the most distinct date rows referenced by facts.

    Ties go to the month name in ascending order, null last.
    """
    used = fact.select("date_id").distinct()
    per_month = (
        used.join(date_dim.select("date_id", "month"), "date_id")
        .groupBy(F.col("month").alias("month_name"))
        .agg(F.count(F.lit(1)).alias("outcome_count"))
    )
    return top_k(per_month, k, [F.desc("outcome_count"), F.asc_nulls_last("month_name")])


def adopted_cats_by_age(
    fact: DataFrame,
    animal_dim: DataFrame,
    date_dim: DataFrame,
    outcome_dim: DataFrame,
    type_dim: DataFrame,
) -> DataFrame:
    """Cat adoptions (exact labels) counted by age band at the outcome."""
    adoption = outcome_dim.where(F.col("outcome_type") == "Adoption").select("outcome_id")
    cat = type_dim.where(F.col("animal_type") == "Cat").select("type_id")
    pairs = (
        fact.join(adoption, "outcome_id", "left_semi")
        .join(cat, "type_id", "left_semi")
        .groupBy("animal_dim_key", "date_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    aged = pairs.join(animal_dim.select("animal_dim_key", "dob"), "animal_dim_key").join(
        date_dim.select("date_id", "ts"), "date_id"
    )
    return (
        aged.groupBy(age_band(age_in_years("dob", "ts")).alias("cat_age_group"))
        .agg(F.sum("n").cast("long").alias("outcome_count"))
    )


def cumulative_outcomes(fact: DataFrame, date_dim: DataFrame, outcome_dim: DataFrame) -> DataFrame:
    """Running count of facts per outcome type at each timestamp, in time order.

    A null timestamp sorts last, so its total is the type's full count.
    """
    counts = fact.groupBy("date_id", "outcome_id").agg(F.count(F.lit(1)).alias("n"))
    per_ts = (
        counts.join(date_dim.select("date_id", "ts"), "date_id")
        .join(outcome_dim, "outcome_id")
        .groupBy(F.col("ts").alias("date"), "outcome_type")
        .agg(F.sum("n").alias("n"))
    )
    totals = running_total(per_ts, ["outcome_type"], "date", "n", F.to_date("date"))
    return sort_rows(totals.select("date", "outcome_type", "cumulative_total"), ["date", "outcome_type"])


# ------------------------------------------------------------- partial star


def surviving_events(staged: DataFrame) -> DataFrame:
    """Staged events that the single-column lookup joins keep."""
    return staged.where(
        F.col("animal_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("outcome_type").isNotNull()
        & F.col("animal_type").isNotNull()
        & F.col("sex").isNotNull()
    )


def _multiplicity(dim: DataFrame, col: str, name: str) -> DataFrame:
    return dim.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def animals_per_type_partial(staged: DataFrame, animal_dim: DataFrame) -> DataFrame:
    """Per animal type of the fanned-out fact: animal variants matched by its events."""
    ids = surviving_events(staged).select("animal_type", "animal_id").distinct()
    nv = _multiplicity(animal_dim, "animal_id", "nv")
    return (
        ids.join(nv, "animal_id")
        .groupBy("animal_type")
        .agg(F.sum("nv").cast("long").alias("animal_count"))
    )


def multi_outcome_animals_partial(staged: DataFrame) -> DataFrame:
    """Animal ids whose surviving events cover more than one outcome type."""
    return (
        surviving_events(staged)
        .select("animal_id", "outcome_type")
        .distinct()
        .groupBy("animal_id")
        .agg(F.count(F.lit(1)).alias("outcome_count"))
        .where(F.col("outcome_count") > 1)
    )


def top_months_partial(staged: DataFrame, date_dim: DataFrame, k: int = 5) -> DataFrame:
    """Top months by distinct date rows whose timestamp some surviving event has."""
    used = surviving_events(staged).select("ts").distinct()
    per_month = (
        date_dim.join(used, "ts", "left_semi")
        .groupBy(F.col("month").alias("month_name"))
        .agg(F.count(F.lit(1)).alias("outcome_count"))
    )
    return top_k(per_month, k, [F.desc("outcome_count"), F.asc_nulls_last("month_name")])


def _weighted_events(staged: DataFrame, date_dim: DataFrame, sex_dim: DataFrame, keys: list[str]) -> DataFrame:
    """Surviving events grouped by ``keys`` with weight nd(ts) x ns(sex) per event."""
    nd = _multiplicity(date_dim, "ts", "nd")
    ns = _multiplicity(sex_dim, "sex", "ns")
    grouped = (
        surviving_events(staged)
        .groupBy(*keys, "ts", "sex")
        .agg(F.count(F.lit(1)).alias("ne"))
    )
    weighted = grouped.join(ns, "sex").join(nd, "ts")
    return weighted.withColumn("w", F.col("ne") * F.col("nd") * F.col("ns"))


def _day_key(year, month, day):
    return year * 10000 + month * 100 + day


def _count_at_or_below(points: DataFrame, queries: DataFrame) -> DataFrame:
    """For each (animal_id, key) query, the weight of points with the same id and key <= query key.

    ``points`` holds (animal_id, key, n) with keys ``yyyyMMdd`` as integers;
    ``queries`` holds distinct (animal_id, key). The count is the total of
    earlier years (a running sum over one row per id and year) plus a running
    sum inside the query's year (at most one row per day of that year for
    points and for queries). No window ever holds more than a calendar's worth
    of rows, however many lines one animal id has.
    """
    year = (F.col("key") / 10000).cast("int")
    per_year = points.groupBy("animal_id", year.alias("y")).agg(F.sum("n").alias("n"))
    asked_years = queries.select("animal_id", year.alias("y")).distinct()
    # Query years sort before point years of the same year: only earlier years count.
    by_year = per_year.select("animal_id", "y", "n", F.lit(1).alias("kind")).unionByName(
        asked_years.select("animal_id", "y", F.lit(0).cast("long").alias("n"), F.lit(0).alias("kind"))
    )
    w_year = Window.partitionBy("animal_id").orderBy("y", "kind").rowsBetween(Window.unboundedPreceding, 0)
    before = (
        by_year.withColumn("before", F.sum("n").over(w_year))
        .where(F.col("kind") == 0)
        .select("animal_id", "y", "before")
    )
    # Points sort before a query with the same key: a point equal to the key counts.
    in_year = points.select("animal_id", "key", "n", F.lit(0).alias("kind")).unionByName(
        queries.select("animal_id", "key", F.lit(0).cast("long").alias("n"), F.lit(1).alias("kind"))
    ).withColumn("y", year)
    w_day = Window.partitionBy("animal_id", "y").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    within = (
        in_year.withColumn("within", F.sum("n").over(w_day))
        .where(F.col("kind") == 1)
        .select("animal_id", "y", "key", "within")
    )
    return within.join(before, ["animal_id", "y"]).select(
        "animal_id", "key", (F.col("before") + F.col("within")).alias("at_or_below")
    )


def adopted_cats_by_age_partial(
    staged: DataFrame, animal_dim: DataFrame, date_dim: DataFrame, sex_dim: DataFrame
) -> DataFrame:
    """Fanned-out fact rows of cat adoptions per age band of the matched variant.

    Each surviving cat adoption matches every variant of its id. Completed age
    is at least k years exactly when the birth date key (yyyyMMdd) is at most
    (event year - k, event month, event day), 29 February included, so the
    bands only need, per event day, how many variants of the id were born on
    or before two keys (ages >= 1 and >= 11). Those counts come from
    ``_count_at_or_below``; events never meet the variants pairwise.
    """
    cats = staged.where((F.col("outcome_type") == "Adoption") & (F.col("animal_type") == "Cat"))
    weighted = _weighted_events(cats, date_dim, sex_dim, ["animal_id"])
    day = F.to_date("ts")
    # One row per (id, event day); it feeds four branches below, so it is
    # materialised once rather than recomputed by each.
    events = freeze(
        weighted.groupBy(
            "animal_id",
            _day_key(F.year(day) - 1, F.month(day), F.dayofmonth(day)).alias("k1"),
            _day_key(F.year(day) - 11, F.month(day), F.dayofmonth(day)).alias("k11"),
        ).agg(F.sum("w").alias("w"))
    )

    # Only ids with a cat adoption matter; restrict the variants before counting.
    adopted_ids = events.select("animal_id").distinct()
    variants = animal_dim.where(F.col("animal_id").isNotNull()).join(adopted_ids, "animal_id", "left_semi")
    per_id = variants.groupBy("animal_id").agg(
        F.count(F.when(F.col("dob").isNotNull(), 1)).alias("born"),
        F.count(F.when(F.col("dob").isNull(), 1)).alias("unborn"),
    )
    points = variants.where(F.col("dob").isNotNull()).groupBy(
        "animal_id", _day_key(F.year("dob"), F.month("dob"), F.dayofmonth("dob")).alias("key")
    ).agg(F.count(F.lit(1)).alias("n"))
    queries = (
        events.select("animal_id", F.col("k1").alias("key"))
        .unionByName(events.select("animal_id", F.col("k11").alias("key")))
        .distinct()
    )
    # Looked up twice (both thresholds): materialise once.
    counts = freeze(_count_at_or_below(points, queries))
    c1 = counts.withColumnsRenamed({"key": "k1", "at_or_below": "c1"})
    c11 = counts.withColumnsRenamed({"key": "k11", "at_or_below": "c11"})
    banded = (
        events.join(per_id, "animal_id")
        .join(c1, ["animal_id", "k1"])
        .join(c11, ["animal_id", "k11"])
        .select(
            F.sum(F.col("w") * (F.col("born") - F.col("c1"))).alias(KITTEN),
            F.sum(F.col("w") * (F.col("c1") - F.col("c11"))).alias(ADULT),
            F.sum(F.col("w") * F.col("c11")).alias(SENIOR),
            F.sum(F.col("w") * F.col("unborn")).alias("none"),
        )
    )
    bands = F.explode(
        F.array(
            *[
                F.struct(F.lit(label).alias("cat_age_group"), F.col(col).cast("long").alias("outcome_count"))
                for label, col in ((KITTEN, KITTEN), (ADULT, ADULT), (SENIOR, SENIOR), (None, "none"))
            ]
        )
    )
    return (
        banded.select(bands.alias("b"))
        .select("b.cat_age_group", "b.outcome_count")
        .where(F.col("outcome_count") > 0)
    )


def cumulative_outcomes_partial(
    staged: DataFrame, animal_dim: DataFrame, date_dim: DataFrame, sex_dim: DataFrame
) -> DataFrame:
    """Running count of fanned-out fact rows per outcome type at each timestamp."""
    weighted = _weighted_events(staged, date_dim, sex_dim, ["animal_id", "outcome_type"])
    nv = _multiplicity(animal_dim, "animal_id", "nv")
    per_ts = (
        weighted.join(nv, "animal_id")
        .groupBy(F.col("ts").alias("date"), "outcome_type")
        .agg(F.sum(F.col("w") * F.col("nv")).alias("n"))
    )
    totals = running_total(per_ts, ["outcome_type"], "date", "n", F.to_date("date"))
    return sort_rows(totals.select("date", "outcome_type", "cumulative_total"), ["date", "outcome_type"])
