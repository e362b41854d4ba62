"""Jobs over the property listings of one city.

Each public function takes a session and the folder holding the tables and
returns a lazy DataFrame. The building blocks (``clean``, ``enrich``,
``district_input``) are reused by the statistical and model jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baldosa.functions.columns import LISTING_KEYWORDS, keyword_flag, safe_divide, safe_log, standard_area
from baldosa.operators import clean as C
from baldosa.operators import describe as D
from baldosa.operators.order_stats import hash_positions, mid_ranks
from baldosa.session import materialize, shared_dir
from baldosa.sources.sinks import write_table
from baldosa.sources.tables import read_table

# The numeric columns the reports describe.
NUMERIC = ["price", "surface_total", "surface_covered", "rooms", "bedrooms", "bathrooms"]
# The same plus coordinates, for clustering and principal components.
POINT_VARS = NUMERIC + ["lat", "lon"]
# Price per m2 used when a neighbourhood has no published reference price.
DEFAULT_PRICE_M2 = 1630.0
CITY = "Ciudad Capital"
FREE_TEXT = ("title", "description")


def listings(spark: SparkSession, root: str) -> DataFrame:
    """The raw listings table."""
    return read_table(spark, root, "listings")


# ---------------------------------------------------------------- cleaning


def distinct_ads(raw: DataFrame) -> DataFrame:
    """Ads without their free text; those equal in every column but ``id``, text included, count once.

    Texts are compared by digest, which is much smaller to shuffle.
    """
    texts = [c for c in FREE_TEXT if c in raw.columns]
    return C.dedupe_rows(raw.withColumns({c: F.unhex(F.sha2(c, 256)) for c in texts}), "id").drop(*texts)


def repair(raw: DataFrame, max_total: float = 5000.0, max_lat: float = -34.0, text: bool = True) -> DataFrame:
    """The reports' repair of raw listings.

    1. rows equal in every column but ``id`` count once (lowest id kept);
    2. latitude and longitude are exchanged (the source stores them swapped);
    3. rows with ``lat <= max_lat`` and ``surface_total <= max_total`` stay (nulls drop);
    4. covered area above total area is exchanged;
    5. null covered area becomes total times the median covered/total ratio,
       null total becomes covered;
    6. rooms, bedrooms and bathrooms are filled by the ordered rules.

    Without ``text``, titles and descriptions are dropped once they have told
    repeated ads apart, and what is left is stored before the median reads it.
    """
    cols = [c for c in raw.columns if text or c not in FREE_TEXT]
    out = C.dedupe_rows(raw, "id") if text else distinct_ads(raw)
    out = C.swap_columns(out, "lat", "lon")
    out = out.where((F.col("lat") <= max_lat) & (F.col("surface_total") <= max_total))
    out = out if text else materialize(out)
    out = C.enforce_order(out, "surface_covered", "surface_total")
    out = C.impute_by_ratio(out, "surface_covered", "surface_total")
    out = out.withColumn("surface_total", F.coalesce(F.col("surface_total"), F.col("surface_covered")))
    out = C.impute_room_counts(out)
    return out.select(*cols)


def clean(raw: DataFrame) -> DataFrame:
    """Repaired listings without their free text, from rows stored once: every report reads them several times."""
    return repair(raw, text=False)


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned listings, written to the shared folder and read back.

    Writing the table cuts the lineage of the dedupe, median and fill steps,
    so later jobs (and retried tasks) start from the stored result.
    """
    path = shared_dir(spark, "clean_listings")
    write_table(repair(listings(spark, root)), path)
    return spark.read.parquet(path)


def enrich(df: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """District and zone by exact neighbourhood name (left join; misses give nulls).

    The neighbourhood table is a small dimension; adaptive execution
    broadcasts it after measuring it.
    """
    dim = neighbourhoods.select(F.col("barrio").alias("l3"), "barrio_corregido", "comuna", "zona")
    return df.join(dim, "l3", "left")


def with_unit_prices(df: DataFrame) -> DataFrame:
    """Adds standard area and price per standard, total and covered square metre."""
    std = standard_area("surface_total", "surface_covered")
    return df.withColumn("superficie_estandar", std).withColumns(
        {
            "precio_m2": safe_divide("price", "superficie_estandar"),
            "precio_m2_total": safe_divide("price", "surface_total"),
            "precio_m2_cubierta": safe_divide("price", "surface_covered"),
        }
    )


def district_input(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Cleaned city sale listings in dollars with district, zone, standard area and price per m2."""
    base = cleaned if cleaned is not None else clean(listings(spark, root))
    city = C.filter_segment(base, equals={"l2": CITY, "operation_type": "Venta", "currency": "USD"})
    return with_unit_prices(enrich(city, read_table(spark, root, "neighbourhoods")))


def district_price_report(spark: SparkSession, root: str) -> DataFrame:
    """Per district: n, min, max, mean, variance and sd of price, standard area and price per m2.

    The enriched listings are written to the shared folder first; the summary
    reads them back.
    """
    path = shared_dir(spark, "district_listings")
    write_table(district_input(spark, root).drop("precio_m2_total", "precio_m2_cubierta"), path)
    enriched = spark.read.parquet(path)
    return D.grouped_summary(enriched, ["price", "superficie_estandar", "precio_m2"], ["comuna"])


# ---------------------------------------------------------------- describing


def listing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen descriptive statistics per numeric column of the cleaned listings."""
    return D.profile(clean(listings(spark, root)), NUMERIC)


def listing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per region: rows, priced rows, dollar sales, distinct neighbourhoods, repeated content."""
    raw = listings(spark, root)
    basic = raw.groupBy("l2").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count("price").cast("long").alias("priced"),
        F.count_if((F.col("currency") == "USD") & (F.col("operation_type") == "Venta")).cast("long").alias("usd_sales"),
        F.count_distinct("l3").cast("long").alias("neighbourhoods"),
    )
    content = [c for c in raw.columns if c != "id"]
    groups = raw.groupBy(*content).agg(F.count(F.lit(1)).alias("_copies"))
    dups = groups.groupBy("l2").agg(F.sum(F.col("_copies") - 1).cast("long").alias("duplicate_content"))
    return C.join_null_safe(basic, dups, ["l2"], "left").select("l2", "rows", "priced", "usd_sales", "neighbourhoods", "duplicate_content")


def keyword_flags(spark: SparkSession, root: str) -> DataFrame:
    """0/1 flags for the feature words found in each description."""
    raw = listings(spark, root)
    return raw.select("id", *[keyword_flag("description", w).alias(w) for w in LISTING_KEYWORDS])


def keyword_flag_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of listings mentioning each feature word."""
    return D.flag_frequencies(keyword_flags(spark, root), LISTING_KEYWORDS, name="word")


def neighbourhood_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Listings per neighbourhood with share and rank."""
    return D.frequency_table(listings(spark, root), "l3")


def top_neighbourhoods_with_other(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """The six most frequent neighbourhoods plus one remainder row."""
    return D.top_k_with_other(listings(spark, root), "l3", k)


def neighbourhood_cumulative_share(spark: SparkSession, root: str) -> DataFrame:
    """Running share of listings over neighbourhoods ordered by frequency."""
    freq = neighbourhood_frequency(spark, root)
    # The frequency table has one row per neighbourhood, not per listing.
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("n").over(Window.partitionBy())
    return freq.select("l3", "rank", (100.0 * F.sum("n").over(running) / total).alias("cumulative_share"))


def listing_districts(spark: SparkSession, root: str) -> DataFrame:
    """District and zone of each listing by exact neighbourhood name."""
    raw = listings(spark, root).select("id", "l3")
    return enrich(raw, read_table(spark, root, "neighbourhoods")).select("id", "l3", "barrio_corregido", "comuna", "zona")


def district_zone_contingency(spark: SparkSession, root: str) -> DataFrame:
    """Property type by zone counts with zero cells, margins and shares."""
    raw = listings(spark, root).select("id", "l3", "property_type")
    with_zone = enrich(raw, read_table(spark, root, "neighbourhoods"))
    return D.contingency(with_zone, "property_type", "zona")


def expand_contingency_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per counted case of the property type by zone table."""
    cells = district_zone_contingency(spark, root)
    return D.expand_contingency(cells, ["property_type", "zona"], "n", "copy")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of the numeric columns on complete cleaned rows."""
    return D.correlation_matrix(clean(listings(spark, root)), NUMERIC)


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Right-closed equal-width price bins (Sturges' count) of the cleaned listings."""
    return D.histogram(clean(listings(spark, root)), "price")


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of total area per property type."""
    return D.box_stats(listings(spark, root), "surface_total", ["property_type"])


def coordinate_density_grid(spark: SparkSession, root: str) -> DataFrame:
    """Counts of swapped-back coordinates on a 25 x 25 grid over the city."""
    swapped = listings(spark, root).select(F.col("lon").alias("latitude"), F.col("lat").alias("longitude"))
    return D.density_grid(swapped, "latitude", "longitude", (-34.75, -34.50), (-58.55, -58.30), 25, ("lat_bin", "lon_bin"))


# ---------------------------------------------------------------- repairs


def dedupe_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct ad content with its lowest id and number of copies."""
    out = C.dedupe_rows(listings(spark, root), "id", copies_col="copies")
    return out.select("id", "l3", "price", "created_on", F.col("copies").cast("long"))


def swap_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Latitude and longitude exchanged back."""
    return C.swap_columns(listings(spark, root), "lat", "lon").select("id", "lat", "lon")


def enforce_area_order(spark: SparkSession, root: str) -> DataFrame:
    """Covered and total area exchanged where covered exceeds total."""
    return C.enforce_order(listings(spark, root), "surface_covered", "surface_total").select("id", "surface_total", "surface_covered")


def patch_listing_cells(spark: SparkSession, root: str, patches: list[tuple] | None = None) -> DataFrame:
    """Overwrite named cells. By default: covered area 63, 71.2 and 13 for the
    three smallest ids and property type 'Casa' for the fourth."""
    raw = listings(spark, root)
    if patches is None:
        ids = [r[0] for r in raw.select("id").orderBy("id").limit(4).collect()]
        values = [63.0, 71.2, 13.0]
        patches = [(i, "surface_covered", v) for i, v in zip(ids[:3], values)]
        if len(ids) > 3:
            patches.append((ids[3], "property_type", "Casa"))
    return C.patch_cells(raw, "id", patches).select("id", "surface_covered", "property_type")


def impute_coordinates_by_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Missing coordinates filled with the neighbourhood, then the overall median."""
    swapped = C.swap_columns(listings(spark, root).select("id", "l3", "lat", "lon"), "lat", "lon")
    return C.impute_by_group(swapped, ["lat", "lon"], "l3").select("id", "lat", "lon")


def impute_area_by_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Missing covered area filled as total times the median covered/total ratio."""
    raw = listings(spark, root).select("id", "surface_covered", "surface_total")
    return C.impute_by_ratio(raw, "surface_covered", "surface_total").select("id", "surface_covered", "surface_total")


def impute_area_from_peer(spark: SparkSession, root: str) -> DataFrame:
    """Each missing area filled from the other area column."""
    raw = listings(spark, root).select("id", "surface_covered", "surface_total")
    return C.impute_from_peer(raw, "surface_covered", "surface_total")


def impute_room_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rooms, bedrooms and bathrooms filled by the ordered rules."""
    raw = listings(spark, root).select("id", "rooms", "bedrooms", "bathrooms")
    return C.impute_room_counts(raw)


def unit_prices(spark: SparkSession, root: str) -> DataFrame:
    """Standard area and price per standard, total and covered m2 of each listing."""
    raw = listings(spark, root).select("id", "price", "surface_total", "surface_covered")
    return with_unit_prices(raw).select("id", "superficie_estandar", "precio_m2", "precio_m2_total", "precio_m2_cubierta")


def log_prices(spark: SparkSession, root: str) -> DataFrame:
    """Natural logarithms of price and areas (null for non-positive values)."""
    raw = listings(spark, root)
    return raw.select(
        "id",
        safe_log("price").alias("log_price"),
        safe_log("surface_total").alias("log_surface_total"),
        safe_log("surface_covered").alias("log_surface_covered"),
    )


def equal_width_bins(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Cleaned prices cut into five right-closed equal-width bins."""
    cleaned = clean(listings(spark, root)).select("id", "price")
    return D.bin_equal_width(cleaned, "price", k, "bin")


def standardize(df: DataFrame, cols: list[str], prefix: str = "z_") -> DataFrame:
    """z-scores with the sample sd over each column's non-null values; sd 0 gives null."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_samp(c).alias(f"_s_{c}")]
    stats = df.agg(*aggs).first().asDict()
    out = df
    for c in cols:
        m, s = stats[f"_m_{c}"], stats[f"_s_{c}"]
        if m is None or s is None or s == 0:
            z = F.lit(None).cast("double")
        else:
            z = (F.col(c) - F.lit(m)) / F.lit(s)
        out = out.withColumn(f"{prefix}{c}", z)
    return out


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """z-scores of the cleaned numeric columns (sample standard deviation)."""
    cleaned = clean(listings(spark, root))
    out = standardize(cleaned, NUMERIC)
    return out.select("id", *[f"z_{c}" for c in NUMERIC])


def reference_price_lookup(spark: SparkSession, root: str, default: float = DEFAULT_PRICE_M2) -> DataFrame:
    """Published price per m2 of each listing's neighbourhood, 1630 on a miss."""
    raw = listings(spark, root).select("id", "l3")
    ref = read_table(spark, root, "reference_prices").select(F.col("barrio").alias("l3"), F.col("precio_m2").alias("_ref"))
    joined = raw.join(ref, "l3", "left")
    return joined.select(
        "id", "l3", F.coalesce(F.col("_ref"), F.lit(default)).alias("precio_m2"), F.col("_ref").isNotNull().alias("matched")
    )


# ---------------------------------------------------------------- selection

# Neighbourhoods the price job leaves out of its training segment.
EXCLUDED_NEIGHBOURHOODS = ["Astillero", "Recodo", "Villa Ceibo"]
# Property types the price model covers: houses, flats and garages.
MODELLED_TYPES = ["Casa", "Departamento", "Cochera"]


def sale_segment_rows(df: DataFrame) -> DataFrame:
    """Dollar sale ads of houses, flats and garages in the city, outside the excluded neighbourhoods."""
    seg = C.filter_segment(
        df,
        equals={"ad_type": "Propiedad", "currency": "USD", "l2": CITY, "operation_type": "Venta"},
        within={"property_type": MODELLED_TYPES},
    )
    return seg.where(F.col("l3").isNotNull() & ~F.col("l3").isin(*EXCLUDED_NEIGHBOURHOODS))


def sale_segment(spark: SparkSession, root: str) -> DataFrame:
    """The modelled market segment of the raw listings."""
    return sale_segment_rows(listings(spark, root)).select("id", "l3", "property_type", "price")


def coordinate_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose swapped-back coordinates fall outside the city's range, with the reason."""
    raw = listings(spark, root).select("id", F.col("lon").alias("latitude"), F.col("lat").alias("longitude"))
    lat_bad = (F.col("latitude") > -34) | (F.col("latitude") < -35)
    lon_bad = (F.col("longitude") > -58) | (F.col("longitude") < -59)
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    out = raw.where(known & (lat_bad | lon_bad))
    reason = F.when(lat_bad & lon_bad, "both").when(lat_bad, "lat").otherwise("lon")
    return out.select("id", "latitude", "longitude", reason.alias("reason"))


def exclude_expensive_m2(spark: SparkSession, root: str, cap: float = 15000.0) -> DataFrame:
    """Listings without a price per covered m2 above 15000 (unknown ratios kept)."""
    raw = listings(spark, root).select("id", "price", "surface_covered")
    return C.exclude_where(raw, safe_divide("price", "surface_covered") > cap)


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Listings with every modelled numeric column known."""
    cols = NUMERIC + ["lat", "lon"]
    return C.drop_missing(listings(spark, root).select("id", *cols), cols)


def remove_named_listings(spark: SparkSession, root: str) -> DataFrame:
    """Remove the smallest id and every repost of earlier content, by key."""
    raw = listings(spark, root)
    named = raw.select(F.min("id").alias("id")).unionByName(C.repeated_content_keys(raw, "id"))
    return C.pick_rows(raw, "id", named, keep=False).select("id", "l3", "price")


def stack_listing_sets(spark: SparkSession, root: str) -> DataFrame:
    """Priced and unpriced listings in one table with a source tag."""
    train = listings(spark, root).withColumn("source", F.lit("train"))
    test = read_table(spark, root, "listings_unpriced").withColumn("source", F.lit("test"))
    both = train.unionByName(test, allowMissingColumns=True)
    return both.select("source", "id", "l3", "price", "surface_total")


def neighbourhood_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct raw neighbourhood names of city listings per source, written one per line."""
    parts = []
    for source, table in (("train", "listings"), ("test", "listings_unpriced")):
        t = read_table(spark, root, table)
        parts.append(t.where(F.col("l2") == CITY).select(F.lit(source).alias("source"), "l3").distinct())
    names = parts[0].unionByName(parts[1])
    target = out or shared_dir(spark, "neighbourhood_lists")
    from baldosa.sources.sinks import export_distinct

    for source in ("train", "test"):
        export_distinct(names.where(F.col("source") == source), "l3", f"{target}/{source}")
    return names


# ---------------------------------------------------------------- ranks and samples


def average_rank(spark: SparkSession, root: str) -> DataFrame:
    """Mid-ranks of price per standard m2 over the district input."""
    rows = district_input(spark, root).where(F.col("precio_m2").isNotNull()).select("id", "precio_m2")
    return mid_ranks(rows, "precio_m2").select("id", "precio_m2", "rank")


def sample_rows(df: DataFrame, n: int, seed: int, key: list[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, the ``n`` first in a seeded hash order."""
    placed = hash_positions(df, seed, key)
    return placed.where(F.col("_pos") < n).drop("_pos", "_n")


def split_holdout(df: DataFrame, prop: float, seed: int, key: list[str], by: list[str] | None = None) -> DataFrame:
    """``split`` = 'train' for the first ``floor(n * prop)`` rows of a seeded hash order (per group)."""
    placed = hash_positions(df, seed, key, by or [])
    cut = F.floor(F.col("_n") * F.lit(prop))
    return placed.withColumn("split", F.when(F.col("_pos") < cut, "train").otherwise("test")).drop("_pos", "_n")


def assign_folds_rows(df: DataFrame, k: int, seed: int, key: list[str]) -> DataFrame:
    """Fold = position in a seeded hash order modulo k; sizes differ by at most one."""
    placed = hash_positions(df, seed, key)
    return placed.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_pos", "_n")


def sample_listings(spark: SparkSession, root: str, n: int = 500, seed: int = 893) -> DataFrame:
    """Exactly 500 cleaned listings drawn reproducibly for seed 893."""
    return sample_rows(clean(listings(spark, root)), n, seed, ["id"]).select("id", "price", "l3")


def holdout_split(spark: SparkSession, root: str, prop: float = 0.8, seed: int = 42) -> DataFrame:
    """Cleaned listings split into floor(0.8 n) training rows and the rest."""
    return split_holdout(clean(listings(spark, root)).select("id"), prop, seed, ["id"])


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per neighbourhood from a mergeable sketch (rank error about n / accuracy).

    ``percentile_approx`` keeps a bounded summary per group on each partition
    and merges them, so memory does not grow with the group.
    """
    rows = district_input(spark, root).where(F.col("precio_m2").isNotNull())
    q = F.percentile_approx("precio_m2", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("l3").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")).select(
        "l3", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
