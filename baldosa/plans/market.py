"""The market over time: stock, flow and asking prices of city sale ads."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baldosa.functions.columns import safe_divide
from baldosa.operators import clean as C
from baldosa.operators.order_stats import exact_medians
from baldosa.plans import listings as L
from baldosa.plans import price_model
from baldosa.session import materialize

NO_END = "9999-12-31"

MARKET_INVENTORY_SQL = """
WITH ads AS (
  SELECT l3, price, surface_covered, start_date, nullif(end_date, DATE '9999-12-31') AS end_date
  FROM listings
  WHERE ad_type = 'Propiedad' AND currency = 'USD' AND l2 = 'Ciudad Capital' AND operation_type = 'Venta'
    AND property_type IN ('Casa', 'Departamento', 'Cochera')
    AND l3 IS NOT NULL AND l3 NOT IN ('Astillero', 'Recodo', 'Villa Ceibo')
  GROUP BY ad_type, start_date, end_date, created_on, lat, lon, l1, l2, l3, rooms, bedrooms, bathrooms,
           surface_total, surface_covered, price, currency, title, description, property_type, operation_type
), valid AS (SELECT * FROM ads WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)),
months AS (SELECT DISTINCT CAST(date_trunc('month', start_date) AS DATE) AS month FROM valid)
SELECT l3, month, count(*) AS active,
  count(*) FILTER (WHERE date_trunc('month', start_date) = month) AS started,
  count(*) FILTER (WHERE date_trunc('month', end_date) = month) AS ended,
  median(CASE WHEN surface_covered > 0 THEN price / surface_covered END) AS median_m2,
  median(CASE WHEN date_trunc('month', end_date) = month THEN end_date - start_date END) AS median_days
FROM valid JOIN months ON date_trunc('month', start_date) <= month AND (end_date IS NULL OR end_date >= month)
GROUP BY l3, month
"""


def market_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Ads on the market, started and ended per neighbourhood and month, with median price per m2 and days until the end.

    Repeated ads count once. An ad stands in every month from its start to
    its end, or to the last month in which any ad starts. Ads without a start
    or with an end before it are left out.
    """
    ads = L.sale_segment_rows(C.dedupe_rows(L.listings(spark, root), "id"))
    end = F.when(F.col("end_date") != F.lit(NO_END).cast("date"), F.col("end_date"))
    spans = ads.select("l3", "price", "surface_covered", F.col("start_date").alias("start"), end.alias("end"))
    spans = materialize(spans.where(F.col("start").isNotNull() & (F.col("end").isNull() | (F.col("end") >= F.col("start")))))
    month = lambda c: F.trunc(c, "month")
    latest = F.lit(spans.agg(month(F.max("start"))).first()[0]).cast("date")
    months = F.sequence(month("start"), F.least(month("end"), latest), F.expr("interval 1 month"))
    ended = F.col("month") == month("end")
    monthly = spans.withColumn("month", F.explode(months)).select(
        "l3",
        "month",
        (F.col("month") == month("start")).alias("starts"),
        F.coalesce(ended, F.lit(False)).alias("ends"),
        F.when(F.col("surface_covered") > 0, safe_divide("price", "surface_covered")).alias("median_m2"),
        F.when(ended, F.date_diff("end", "start")).alias("median_days"),
    )
    counts = monthly.groupBy("l3", "month").agg(
        F.count("*").alias("active"), F.count_if("starts").alias("started"), F.count_if("ends").alias("ended")
    )
    return counts.join(exact_medians(monthly, ["median_m2", "median_days"], ["l3", "month"]), ["l3", "month"], "left")


EARTH_RADIUS_KM = 6371.0
PROPERTY_TYPE = ["es_casa", "es_cochera", "es_depto"]


PAIRS_AT_ONCE = 1 << 20
TASK_PAIRS = 2_000_000_000  # ads times offers that one task compares


def _medians(ads: pa.Table, offers: pa.Table, km: float, tolerance: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and median price per m2 of each ad's comparable offers."""
    m2, price = (offers.column(c).to_numpy() for c in ("m2", "price_m2"))
    order = np.argsort(price, kind="stable")  # unknown prices, NaN here, come last
    m2, price, known = m2[order], price[order], int((~np.isnan(price)).sum())
    places, own = (np.stack([t.column(c).to_numpy() for c in "xyz"]) for t in (offers, ads))
    places, reach = places[:, order], (2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)) ** 2
    sizes = ads.column("m2").to_numpy()
    count, median = np.zeros(len(sizes), np.int64), np.full(len(sizes), np.nan)
    by_size = np.argsort(sizes, kind="stable")
    for same in np.split(by_size, np.flatnonzero(np.diff(sizes[by_size])) + 1):
        alike = np.flatnonzero(np.abs(m2 - sizes[same[0]]) * tolerance <= sizes[same[0]])
        there, priced = places[:, alike], np.searchsorted(alike, known)
        step = max(1, PAIRS_AT_ONCE // max(len(alike), 1))
        for some in (same[i : i + step] for i in range(0, len(same), step)):
            near = sum((a[:, None] - b) ** 2 for a, b in zip(own[:, some], there)) <= reach
            count[some] = near.sum(axis=1)
            for ad, row in zip(some, near[:, :priced]):
                found = np.flatnonzero(row)
                if len(found):
                    middle = alike[found[[(len(found) - 1) // 2, len(found) // 2]]]
                    median[ad] = price[middle].mean()
    return count, median


def value_by_comparables(ads: DataFrame, sold: DataFrame, km: float = 1.0, tolerance: int = 10, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Each ad's price from the median price per m2 of priced ads near it.

    Comparable are ads of the same type within ``km`` whose whole square
    metres differ by at most a ``tolerance``-th of the ad's. An ad stands in
    one cell of latitude, longitude and doublings of size; priced ads go to
    every cell that may hold an ad they are comparable to. So all comparables
    of an ad meet in one task, and no pairs leave it. Ads of a crowded cell
    are dealt to several tasks. Ads without comparables keep null values.
    """
    degrees = math.degrees(km / EARTH_RADIUS_KM) * 1.001
    # Meridians lie closest together at the highest latitude of either table.
    top = ads.select("lat").unionByName(sold.select("lat")).agg(F.max(F.abs("lat"))).first()[0] or 0.0
    narrow = max(math.cos(math.radians(min(top + degrees, 90.0))), 1e-6)
    widths = {"lat": degrees, "lon": min(degrees / narrow, 360.0)}
    cells = [*PROPERTY_TYPE, "cell_lat", "cell_lon", "cell_size"]

    def placed(df: DataFrame) -> DataFrame:
        known = df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("surface_total") >= 1))
        lat, lon = F.radians("lat"), F.radians("lon")
        return known.withColumns({
            "m2": F.floor("surface_total").cast("double"),
            "x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat),
            **{f"cell_{c}": F.floor(F.col(c) / width) for c, width in widths.items()},
        })

    ads = materialize(ads.withColumn("ad", F.monotonically_increasing_id()))
    doublings = lambda m2: F.floor(F.log2(m2))
    seekers = materialize(placed(ads).withColumn("cell_size", doublings(F.col("m2"))).select("ad", *cells, "m2", "x", "y", "z"))
    offers = placed(sold).withColumn("price_m2", F.coalesce(F.col("price") / F.col("surface_total"), F.lit(float("nan"))))
    for cell in ("cell_lat", "cell_lon"):
        offers = offers.withColumn(cell, F.explode(F.array(F.col(cell) - 1, F.col(cell), F.col(cell) + 1)))
    least, most = (doublings(F.col("m2") * m) for m in (0.999 / (1 + 1 / tolerance), 1.001 / (1 - 1 / tolerance)))
    offers = offers.withColumn("cell_size", F.explode(F.sequence(least, most))).select(*cells, "m2", "x", "y", "z", "price_m2")
    offers = materialize(offers.join(seekers.select(*cells).distinct(), cells, "left_semi"))

    here, there = (df.groupBy(*cells).agg(F.count(F.lit(1)).alias(n)) for df, n in ((seekers, "ads"), (offers, "offers")))
    parts = F.least(F.col("ads"), F.ceil(F.col("ads") * F.col("offers") / task_pairs)).cast("int")
    crowds = materialize(here.join(there, cells).select(*cells, parts.alias("parts")))
    dealt = seekers.join(crowds, cells).withColumn("part", F.pmod(F.xxhash64("ad"), F.col("parts")).cast("int")).drop("parts")
    copied = offers.join(crowds, cells).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def valued(key: tuple, ads: pa.Table, offers: pa.Table) -> pa.Table:
        if not ads.num_rows:
            return schema.empty_table()
        count, median = _medians(ads, offers, km, tolerance)
        return pa.table([ads.column("ad"), pa.array(count), pa.array(median, from_pandas=True)], schema=schema)

    schema = pa.schema([("ad", pa.int64()), ("comparables", pa.int64()), ("median_m2", pa.float64())])
    found = dealt.groupBy(*cells, "part").cogroup(copied.groupBy(*cells, "part")).applyInArrow(valued, "ad long, comparables long, median_m2 double")
    return ads.join(found, "ad", "left").select(
        "id",
        F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"),
        "median_m2",
        (F.col("median_m2") * F.col("surface_total")).alias("price"),
    )


def comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    """Value every unpriced listing from similar priced ads within a kilometre.

    Houses, garages and flats have comparables; other property types keep a
    count of 0.
    """
    sold, ads, _ = price_model.frames(spark, root)
    return value_by_comparables(ads.select("id", "lat", "lon", "surface_total", *PROPERTY_TYPE), sold)
