"""How often earthquakes are to be expected: around places, and by country."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seisflow.operators.sphere import EARTH_RADIUS_KM

REACH_KM = 150.0
SPREAD_KM = 50.0
RATE_AREA_KM2 = 10_000.0
DAYS_A_YEAR = 365.25
LEAST_MAIN_SHOCK = 3.0


def days_covered(events: DataFrame) -> Column:
    """UTC dates from the first to the last event, both included, as a literal."""
    row = events.agg(F.min("time").alias("first"), F.max("time").alias("last")).select(
        (F.datediff("last", "first") + 1).alias("days")
    ).first()
    return F.lit(float(row["days"] or 1))


def hazard_map(main_shocks: DataFrame, days: Column) -> DataFrame:
    """Main shocks around every whole degree that has any within reach.

    ``main_shocks`` has ``lon``, ``lat`` and ``magnitude``. A shock lists the grid
    points within its reach itself: a few latitudes, and on each the range of
    longitudes that the reach covers. So there is no join, and a region with very
    many shocks is summed before the shuffle. Shocks weigh less with distance; the
    weights are such that ``yearly_rate`` is per 10,000 km2.
    """
    reach = REACH_KM / EARTH_RADIUS_KM
    wide = math.degrees(reach) + 1e-6
    valid = main_shocks.where(
        (F.col("magnitude") >= LEAST_MAIN_SHOCK) & ~F.isnan("magnitude")
        & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)
    )
    lats = F.sequence(
        F.greatest(F.ceil(F.col("lat") - wide), F.lit(-90)), F.least(F.floor(F.col("lat") + wide), F.lit(90))
    )
    rows = valid.select("lon", "lat", "magnitude", F.explode(lats).alias("to_lat"))
    a, b = F.radians("lat"), F.radians("to_lat")
    # Half the range of longitudes; all of them at a pole or where the reach holds one.
    flat = F.cos(a) * F.cos(b)
    cosine = F.when(flat > 1e-9, (math.cos(reach) - F.sin(a) * F.sin(b)) / flat).otherwise(-1.0)
    half = F.degrees(F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))) + 1e-4
    lons = F.when(half >= 180, F.sequence(F.lit(-180), F.lit(179))).otherwise(
        F.sequence(F.ceil(F.col("lon") - half).cast("int"), F.floor(F.col("lon") + half).cast("int"))
    )
    # A range without a whole degree would make a falling sequence.
    some = (half >= 180) | (F.ceil(F.col("lon") - half) <= F.floor(F.col("lon") + half))
    rows = rows.where(some).withColumn("to_lon", F.explode(lons))
    haversine = F.pow(F.sin(F.radians(F.col("to_lat") - F.col("lat")) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(
        F.sin(F.radians(F.col("to_lon") - F.col("lon")) / 2), 2
    )
    km = F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)
    # The weights of all places around a shock add up to this area.
    scale = RATE_AREA_KM2 / (math.pi * SPREAD_KM**2)
    return (
        rows.withColumn("km", km)
        .where(F.col("km") <= REACH_KM)
        .groupBy(
            (F.pmod(F.col("to_lon") + 180, F.lit(360)) - 180).cast("int").alias("lon"),
            F.col("to_lat").cast("int").alias("lat"),
        )
        .agg(
            F.count("*").alias("main_shocks"),
            F.max("magnitude").alias("max_magnitude"),
            (F.sum(F.exp(-F.pow(F.col("km") / SPREAD_KM, 2))) * scale * DAYS_A_YEAR / days).alias("yearly_rate"),
        )
    )


#: Fewer complete events than this say too little about a country.
LEAST_COMPLETE = 50
REDRAWS = 4000
_COUNTRY_RATES = (
    "country string, events long, completeness double, complete_events long, "
    "b_value double, b_low double, b_high double, yearly_m5 double"
)


def _slope(tenths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Completeness in tenths, complete events and b-value of each row of
    ``counts``, which holds how many events have each magnitude of ``tenths``."""
    mode = len(tenths) - 1 - np.argmax(counts[:, ::-1], axis=1)
    complete_from = tenths[mode] + 2
    complete = counts * (tenths >= complete_from[:, None])
    n = complete.sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = (complete @ tenths) / n
        return complete_from, n, math.log10(math.e) / ((mean - complete_from) / 10 + 0.05)


def _country_rates(classes: pd.DataFrame, days: float) -> pd.DataFrame:
    classes = classes.sort_values("tenths")
    tenths, counts = classes["tenths"].to_numpy(), classes["n"].to_numpy()
    total = int(counts.sum())
    complete_from, n, b = (x[0] for x in _slope(tenths, counts[None, :]))
    row = {"country": classes["country"].iloc[0], "events": total, "completeness": complete_from / 10, "complete_events": int(n)}
    if n >= LEAST_COMPLETE:
        # Drawing events again is drawing their number in each class again.
        drawn = np.random.default_rng(total).multinomial(total, counts / total, REDRAWS)
        found = _slope(tenths, drawn)[2]
        low, high = np.quantile(found[np.isfinite(found)], [0.025, 0.975])
        yearly = float(n) * 10 ** (b * (complete_from / 10 - 5)) * DAYS_A_YEAR / days
        row |= {"b_value": b, "b_low": low, "b_high": high, "yearly_m5": yearly}
    names = [c.split()[0] for c in _COUNTRY_RATES.split(", ")]
    return pd.DataFrame([row]).reindex(columns=names)


def country_seismicity(facts: DataFrame) -> DataFrame:
    """One row per country with the magnitude from which its record is complete
    and the yearly number of events of magnitude 5 or more to be expected.

    Networks miss small events, and some miss more than others, so plain counts do
    not compare. The record is taken as complete from 0.2 above the most frequent
    magnitude. The share of large events (``b_value``) comes from the complete part by
    maximum likelihood; its middle 95 % under redrawing the events with
    replacement are ``b_low`` to ``b_high``. Stored repeats count once. Only the
    number of events per country and tenth of a magnitude leaves the first
    aggregation, so no country is too large for a task.
    """
    m = F.col("magnitude")
    events = (
        facts.where(F.col("country").isNotNull() & m.isNotNull() & ~F.isnan(m) & (F.abs(m) < 1e6))
        .select("earthquake_id", "time", "magnitude", "country")
        .distinct()
    )
    row = events.agg((F.datediff(F.max("time"), F.min("time")) + 1).alias("days")).first()
    tenths = F.floor(m.cast("decimal(18,9)") * 10 + F.lit(0.5).cast("decimal(2,1)")).cast("long")
    classes = events.groupBy("country", tenths.alias("tenths")).agg(F.count("*").alias("n"))
    days = float(row["days"] or 1)

    def rates(own: pd.DataFrame) -> pd.DataFrame:
        return _country_rates(own, days)

    return classes.groupBy("country").applyInPandas(rates, _COUNTRY_RATES)
