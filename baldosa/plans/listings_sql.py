"""The listing jobs restated in plain SQL (DuckDB dialect).

Each constant computes the same table as the job of the same name, over
views named after the tables. Tests run both and compare; the SQL is the
specification in another form, not an execution path.
"""

# The reports' repair of raw listings, step by step.
CLEAN_LISTINGS_SQL = """
WITH deduped AS (
  SELECT min(id) AS id, ad_type, start_date, end_date, created_on, lat, lon, l1, l2, l3, rooms, bedrooms,
         bathrooms, surface_total, surface_covered, price, currency, title, description, property_type, operation_type
  FROM listings GROUP BY ALL
), swapped AS (
  SELECT * REPLACE (lon AS lat, lat AS lon) FROM deduped
), kept AS (
  SELECT * FROM swapped WHERE lat <= -34 AND surface_total <= 5000
), ordered AS (
  SELECT * REPLACE (
    CASE WHEN surface_covered > surface_total THEN surface_total ELSE surface_covered END AS surface_covered,
    CASE WHEN surface_covered > surface_total THEN surface_covered ELSE surface_total END AS surface_total)
  FROM kept
), ratio AS (
  SELECT median(surface_covered / surface_total) AS r FROM ordered
  WHERE surface_covered IS NOT NULL AND surface_total IS NOT NULL AND surface_covered <> 0 AND surface_total <> 0
), areas AS (
  SELECT o.* REPLACE (coalesce(o.surface_covered, o.surface_total * ratio.r) AS surface_covered) FROM ordered o, ratio
), areas2 AS (
  SELECT * REPLACE (coalesce(surface_total, surface_covered) AS surface_total) FROM areas
), r1 AS (SELECT * REPLACE (coalesce(bathrooms, 1) AS bathrooms) FROM areas2
), r2 AS (SELECT * REPLACE (CASE WHEN bedrooms IS NULL AND rooms > 1 THEN rooms - 1 ELSE bedrooms END AS bedrooms) FROM r1
), r3 AS (SELECT * REPLACE (CASE WHEN rooms IS NULL AND bedrooms IS NOT NULL THEN bedrooms + 1 ELSE rooms END AS rooms) FROM r2
), r4 AS (SELECT * REPLACE (
    CASE WHEN rooms IS NULL AND bathrooms = 1 THEN 1 ELSE rooms END AS rooms,
    CASE WHEN rooms IS NULL AND bathrooms = 1 AND bedrooms IS NULL THEN 1 ELSE bedrooms END AS bedrooms) FROM r3
), r5 AS (SELECT * REPLACE (CASE WHEN rooms IS NULL AND bathrooms > 1 THEN bathrooms + 1 ELSE rooms END AS rooms) FROM r4
), r6 AS (SELECT * REPLACE (
    CASE WHEN bedrooms IS NULL AND rooms = 1 AND bathrooms = 1 THEN 1
         WHEN bedrooms IS NULL AND rooms > 1 AND bathrooms > 1 THEN rooms - 1
         ELSE bedrooms END AS bedrooms) FROM r5)
SELECT id, ad_type, start_date, end_date, created_on, lat, lon, l1, l2, l3,
       CAST(rooms AS INTEGER) AS rooms, CAST(bedrooms AS INTEGER) AS bedrooms, CAST(bathrooms AS INTEGER) AS bathrooms,
       surface_total, surface_covered, price, currency, title, description, property_type, operation_type
FROM r6
"""


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_LISTINGS_SQL})\n{body}"


# Cleaned city sale listings in dollars with district, zone, standard area and price per m2.
DISTRICT_INPUT_SQL = _with_clean(
    """
SELECT c.*, n.barrio_corregido, n.comuna, n.zona,
       c.surface_covered + 0.5 * (c.surface_total - c.surface_covered) AS superficie_estandar,
       CASE WHEN c.surface_covered + 0.5 * (c.surface_total - c.surface_covered) <> 0
            THEN c.price / (c.surface_covered + 0.5 * (c.surface_total - c.surface_covered)) END AS precio_m2
FROM clean c LEFT JOIN neighbourhoods n ON c.l3 = n.barrio
WHERE c.l2 = 'Ciudad Capital' AND c.operation_type = 'Venta' AND c.currency = 'USD'
"""
)

DISTRICT_PRICE_REPORT_SQL = f"""
WITH d AS ({DISTRICT_INPUT_SQL}),
long AS (
  SELECT comuna, 'price' AS variable, price AS value FROM d
  UNION ALL SELECT comuna, 'superficie_estandar', superficie_estandar FROM d
  UNION ALL SELECT comuna, 'precio_m2', precio_m2 FROM d)
SELECT comuna, variable, count(value) AS n, min(value) AS min, max(value) AS max, avg(value) AS mean,
       var_samp(value) AS variance, stddev_samp(value) AS sd
FROM long GROUP BY comuna, variable
"""

LISTING_PROFILE_SQL = _with_clean(
    """
, long AS (
  SELECT 'price' AS variable, CAST(price AS DOUBLE) AS x FROM clean
  UNION ALL SELECT 'surface_total', CAST(surface_total AS DOUBLE) FROM clean
  UNION ALL SELECT 'surface_covered', CAST(surface_covered AS DOUBLE) FROM clean
  UNION ALL SELECT 'rooms', CAST(rooms AS DOUBLE) FROM clean
  UNION ALL SELECT 'bedrooms', CAST(bedrooms AS DOUBLE) FROM clean
  UNION ALL SELECT 'bathrooms', CAST(bathrooms AS DOUBLE) FROM clean
), v AS (SELECT * FROM long WHERE x IS NOT NULL
), base AS (
  SELECT variable, count(x) AS n, min(x) AS min, max(x) AS max, avg(x) AS mean,
         quantile_cont(x, 0.5) AS median, var_samp(x) AS variance, stddev_samp(x) AS sd,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY variable
), moments AS (
  SELECT v.variable, avg(power(x - b.mean, 2)) AS m2, avg(power(x - b.mean, 3)) AS m3, avg(power(x - b.mean, 4)) AS m4,
         quantile_cont(abs(x - b.median), 0.5) AS mad0
  FROM v JOIN base b USING (variable) GROUP BY v.variable
), freq AS (SELECT variable, x, count(*) AS c FROM v GROUP BY variable, x
), mode AS (SELECT variable, arg_min(x, (-c, x)) AS mode FROM freq GROUP BY variable)
SELECT b.variable, b.n, b.min, b.max, b.mean, b.median, mode.mode, b.variance, b.sd,
       CASE WHEN b.mean <> 0 THEN b.sd / b.mean END AS cv, b.q1, b.q3, b.q3 - b.q1 AS iqr, 1.4826 * m.mad0 AS mad,
       CASE WHEN m.m2 > 0 THEN m.m3 / power(m.m2, 1.5) END AS skewness,
       CASE WHEN m.m2 > 0 THEN m.m4 / power(m.m2, 2) END AS kurtosis
FROM base b JOIN moments m USING (variable) JOIN mode USING (variable)
"""
)

LISTING_COUNTS_SQL = """
WITH basic AS (
  SELECT l2, count(*) AS rows, count(price) AS priced,
         count(*) FILTER (WHERE currency = 'USD' AND operation_type = 'Venta') AS usd_sales,
         count(DISTINCT l3) AS neighbourhoods
  FROM listings GROUP BY l2
), groups AS (
  SELECT l2, count(*) AS copies FROM listings
  GROUP BY ad_type, start_date, end_date, created_on, lat, lon, l1, l2, l3, rooms, bedrooms, bathrooms,
           surface_total, surface_covered, price, currency, title, description, property_type, operation_type
), dups AS (SELECT l2, CAST(sum(copies - 1) AS BIGINT) AS duplicate_content FROM groups GROUP BY l2)
SELECT b.l2, b.rows, b.priced, b.usd_sales, b.neighbourhoods, d.duplicate_content
FROM basic b LEFT JOIN dups d ON b.l2 IS NOT DISTINCT FROM d.l2
"""

KEYWORD_FLAGS_SQL = """
SELECT id,
  CAST(contains(lower(description), 'luminoso') AS INTEGER) AS luminoso,
  CAST(contains(lower(description), 'reciclado') AS INTEGER) AS reciclado,
  CAST(contains(lower(description), 'expensas') AS INTEGER) AS expensas,
  CAST(contains(lower(description), 'espectacular') AS INTEGER) AS espectacular,
  CAST(contains(lower(description), 'quincho') AS INTEGER) AS quincho,
  CAST(contains(lower(description), 'terraza') AS INTEGER) AS terraza,
  CAST(contains(lower(description), 'escalera') AS INTEGER) AS escalera,
  CAST(contains(lower(description), 'galeria') AS INTEGER) AS galeria
FROM listings
"""

KEYWORD_FLAG_FREQUENCIES_SQL = f"""
WITH f AS ({KEYWORD_FLAGS_SQL}),
long AS (UNPIVOT f ON luminoso, reciclado, expensas, espectacular, quincho, terraza, escalera, galeria
         INTO NAME word VALUE flag)
SELECT word, count(*) FILTER (WHERE flag = 1) AS ones,
       CASE WHEN count(flag) > 0 THEN 100.0 * count(*) FILTER (WHERE flag = 1) / count(flag) END AS share
FROM long GROUP BY word
"""

NEIGHBOURHOOD_FREQUENCY_SQL = """
SELECT l3, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, l3) AS INTEGER) AS rank
FROM listings WHERE l3 IS NOT NULL GROUP BY l3
"""

TOP_NEIGHBOURHOODS_WITH_OTHER_SQL = f"""
WITH f AS ({NEIGHBOURHOOD_FREQUENCY_SQL})
SELECT l3, n, share FROM f WHERE rank <= 6
UNION ALL
SELECT 'Otros', CAST(coalesce(sum(n) FILTER (WHERE rank > 6), 0) AS BIGINT),
       coalesce(sum(share) FILTER (WHERE rank > 6), 0.0) FROM f
"""

NEIGHBOURHOOD_CUMULATIVE_SHARE_SQL = f"""
WITH f AS ({NEIGHBOURHOOD_FREQUENCY_SQL})
SELECT l3, rank, 100.0 * sum(n) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(n) OVER ()
       AS cumulative_share
FROM f
"""

LISTING_DISTRICTS_SQL = """
SELECT l.id, l.l3, n.barrio_corregido, n.comuna, n.zona
FROM listings l LEFT JOIN neighbourhoods n ON l.l3 = n.barrio
"""

DISTRICT_ZONE_CONTINGENCY_SQL = """
WITH base AS (
  SELECT l.property_type, n.zona FROM listings l LEFT JOIN neighbourhoods n ON l.l3 = n.barrio
  WHERE n.zona IS NOT NULL AND l.property_type IS NOT NULL
), counts AS (SELECT property_type, zona, count(*) AS n FROM base GROUP BY ALL
), rows_ AS (SELECT property_type, sum(n) AS row_total FROM counts GROUP BY ALL
), cols_ AS (SELECT zona, sum(n) AS col_total FROM counts GROUP BY ALL
), cells AS (
  SELECT r.property_type, c.zona, coalesce(k.n, 0) AS n, r.row_total, c.col_total
  FROM rows_ r CROSS JOIN cols_ c LEFT JOIN counts k ON k.property_type = r.property_type AND k.zona = c.zona)
SELECT property_type, zona, CAST(n AS BIGINT) AS n, CAST(row_total AS BIGINT) AS row_total,
       CAST(col_total AS BIGINT) AS col_total, CAST(sum(n) OVER () AS BIGINT) AS total,
       n / sum(n) OVER () AS cell_share, n / row_total AS row_share, n / col_total AS col_share
FROM cells
"""

EXPAND_CONTINGENCY_COUNTS_SQL = f"""
WITH cells AS ({DISTRICT_ZONE_CONTINGENCY_SQL})
SELECT property_type, zona, CAST(g.copy AS INTEGER) AS copy
FROM cells, LATERAL (SELECT unnest(range(1, n + 1)) AS copy) g
WHERE n > 0
"""

CORRELATION_MATRIX_SQL = _with_clean(
    """
, cc AS (SELECT * FROM clean WHERE price IS NOT NULL AND surface_total IS NOT NULL AND surface_covered IS NOT NULL
         AND rooms IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL
), names AS (SELECT unnest(['price','surface_total','surface_covered','rooms','bedrooms','bathrooms']) AS v
), long AS (
  SELECT id, 'price' AS v, CAST(price AS DOUBLE) AS x FROM cc
  UNION ALL SELECT id, 'surface_total', surface_total FROM cc
  UNION ALL SELECT id, 'surface_covered', surface_covered FROM cc
  UNION ALL SELECT id, 'rooms', rooms FROM cc
  UNION ALL SELECT id, 'bedrooms', bedrooms FROM cc
  UNION ALL SELECT id, 'bathrooms', bathrooms FROM cc)
SELECT a.v AS variable, b.v AS other, corr(a.x, b.x) AS r
FROM long a JOIN long b ON a.id = b.id GROUP BY a.v, b.v
"""
)

PRICE_HISTOGRAM_SQL = _with_clean(
    """
, v AS (SELECT CAST(price AS DOUBLE) AS x FROM clean WHERE price IS NOT NULL
), s AS (SELECT min(x) AS lo, max(x) AS hi, CAST(ceil(log2(count(*)) + 1) AS INTEGER) AS k FROM v
), binned AS (
  SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(greatest(CAST(ceil((x - s.lo) / ((s.hi - s.lo) / s.k)) AS INTEGER), 1), s.k) END AS bin
  FROM v, s
), grid AS (SELECT CAST(unnest(range(1, s.k + 1)) AS INTEGER) AS bin, s.lo, s.hi, s.k FROM s)
SELECT g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / g.k) AS lower,
       CASE WHEN g.bin = g.k THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / g.k) END AS upper,
       CAST(count(b.bin) AS BIGINT) AS n
FROM grid g LEFT JOIN binned b ON b.bin = g.bin GROUP BY g.bin, g.lo, g.hi, g.k
"""
)

BOX_STATS_SQL = """
WITH v AS (SELECT property_type, surface_total AS x FROM listings WHERE surface_total IS NOT NULL
), q AS (
  SELECT property_type, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY property_type)
SELECT q.property_type, q.n, q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q.q1 - 1.5 * (q.q3 - q.q1) OR x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM v JOIN q ON v.property_type IS NOT DISTINCT FROM q.property_type
GROUP BY q.property_type, q.n, q.q1, q.median, q.q3
"""

COORDINATE_DENSITY_GRID_SQL = """
WITH p AS (SELECT lon AS latitude, lat AS longitude FROM listings
           WHERE lon BETWEEN -34.75 AND -34.50 AND lat BETWEEN -58.55 AND -58.30)
SELECT CAST(least(greatest(floor((latitude - (-34.75)) / (0.25 / 25)), 0), 24) AS INTEGER) AS lat_bin,
       CAST(least(greatest(floor((longitude - (-58.55)) / (0.25 / 25)), 0), 24) AS INTEGER) AS lon_bin,
       count(*) AS n
FROM p GROUP BY ALL
"""

DEDUPE_LISTINGS_SQL = """
SELECT min(id) AS id, l3, price, created_on, count(*) AS copies
FROM listings
GROUP BY ad_type, start_date, end_date, created_on, lat, lon, l1, l2, l3, rooms, bedrooms, bathrooms,
         surface_total, surface_covered, price, currency, title, description, property_type, operation_type
"""

SWAP_COORDINATES_SQL = "SELECT id, lon AS lat, lat AS lon FROM listings"

ENFORCE_AREA_ORDER_SQL = """
SELECT id,
  CASE WHEN surface_covered > surface_total THEN surface_covered ELSE surface_total END AS surface_total,
  CASE WHEN surface_covered > surface_total THEN surface_total ELSE surface_covered END AS surface_covered
FROM listings
"""

PATCH_LISTING_CELLS_SQL = """
WITH ids AS (SELECT id, row_number() OVER (ORDER BY id) AS k FROM listings ORDER BY id LIMIT 4)
SELECT l.id,
  CASE ids.k WHEN 1 THEN 63.0 WHEN 2 THEN 71.2 WHEN 3 THEN 13.0 ELSE l.surface_covered END AS surface_covered,
  CASE WHEN ids.k = 4 THEN 'Casa' ELSE l.property_type END AS property_type
FROM listings l LEFT JOIN ids ON l.id = ids.id
"""

IMPUTE_COORDINATES_BY_NEIGHBOURHOOD_SQL = """
WITH s AS (SELECT id, l3, lon AS lat, lat AS lon FROM listings
), g AS (SELECT l3, median(lat) AS mlat, median(lon) AS mlon FROM s WHERE l3 IS NOT NULL GROUP BY l3
), f AS (SELECT s.id, coalesce(s.lat, g.mlat) AS lat, coalesce(s.lon, g.mlon) AS lon FROM s LEFT JOIN g ON s.l3 = g.l3
), o AS (SELECT median(lat) AS olat, median(lon) AS olon FROM f)
SELECT f.id, coalesce(f.lat, o.olat) AS lat, coalesce(f.lon, o.olon) AS lon FROM f, o
"""

IMPUTE_AREA_BY_RATIO_SQL = """
WITH r AS (SELECT median(surface_covered / surface_total) AS r FROM listings
           WHERE surface_covered IS NOT NULL AND surface_total IS NOT NULL AND surface_covered <> 0 AND surface_total <> 0)
SELECT id, coalesce(surface_covered, surface_total * r.r) AS surface_covered, surface_total FROM listings, r
"""

IMPUTE_AREA_FROM_PEER_SQL = """
SELECT id, coalesce(surface_covered, surface_total) AS surface_covered, coalesce(surface_total, surface_covered) AS surface_total
FROM listings
"""

IMPUTE_ROOM_COUNTS_SQL = """
WITH r1 AS (SELECT id, rooms, bedrooms, coalesce(bathrooms, 1) AS bathrooms FROM listings
), r2 AS (SELECT * REPLACE (CASE WHEN bedrooms IS NULL AND rooms > 1 THEN rooms - 1 ELSE bedrooms END AS bedrooms) FROM r1
), r3 AS (SELECT * REPLACE (CASE WHEN rooms IS NULL AND bedrooms IS NOT NULL THEN bedrooms + 1 ELSE rooms END AS rooms) FROM r2
), r4 AS (SELECT * REPLACE (
    CASE WHEN rooms IS NULL AND bathrooms = 1 THEN 1 ELSE rooms END AS rooms,
    CASE WHEN rooms IS NULL AND bathrooms = 1 AND bedrooms IS NULL THEN 1 ELSE bedrooms END AS bedrooms) FROM r3
), r5 AS (SELECT * REPLACE (CASE WHEN rooms IS NULL AND bathrooms > 1 THEN bathrooms + 1 ELSE rooms END AS rooms) FROM r4
), r6 AS (SELECT * REPLACE (
    CASE WHEN bedrooms IS NULL AND rooms = 1 AND bathrooms = 1 THEN 1
         WHEN bedrooms IS NULL AND rooms > 1 AND bathrooms > 1 THEN rooms - 1 ELSE bedrooms END AS bedrooms) FROM r5)
SELECT id, CAST(rooms AS INTEGER) AS rooms, CAST(bedrooms AS INTEGER) AS bedrooms, CAST(bathrooms AS INTEGER) AS bathrooms FROM r6
"""

UNIT_PRICES_SQL = """
WITH s AS (SELECT id, price, surface_total, surface_covered,
                  surface_covered + 0.5 * (surface_total - surface_covered) AS std FROM listings)
SELECT id, std AS superficie_estandar,
       CASE WHEN std <> 0 THEN price / std END AS precio_m2,
       CASE WHEN surface_total <> 0 THEN price / surface_total END AS precio_m2_total,
       CASE WHEN surface_covered <> 0 THEN price / surface_covered END AS precio_m2_cubierta
FROM s
"""

LOG_PRICES_SQL = """
SELECT id, CASE WHEN price > 0 THEN ln(price) END AS log_price,
       CASE WHEN surface_total > 0 THEN ln(surface_total) END AS log_surface_total,
       CASE WHEN surface_covered > 0 THEN ln(surface_covered) END AS log_surface_covered
FROM listings
"""

EQUAL_WIDTH_BINS_SQL = _with_clean(
    """
, s AS (SELECT min(price) AS lo, max(price) AS hi FROM clean)
SELECT id, price,
  CASE WHEN price IS NULL THEN NULL WHEN s.hi = s.lo THEN 1
       ELSE CAST(least(greatest(ceil((price - s.lo) / ((s.hi - s.lo) / 5.0)), 1), 5) AS INTEGER) END AS bin
FROM clean, s
"""
)

STANDARDIZE_FEATURES_SQL = _with_clean(
    """
, s AS (SELECT avg(price) mp, stddev_samp(price) sp, avg(surface_total) mt, stddev_samp(surface_total) st,
               avg(surface_covered) mc, stddev_samp(surface_covered) sc, avg(rooms) mr, stddev_samp(rooms) sr,
               avg(bedrooms) mb, stddev_samp(bedrooms) sb, avg(bathrooms) mh, stddev_samp(bathrooms) sh FROM clean)
SELECT id,
  CASE WHEN sp > 0 THEN (price - mp) / sp END AS z_price,
  CASE WHEN st > 0 THEN (surface_total - mt) / st END AS z_surface_total,
  CASE WHEN sc > 0 THEN (surface_covered - mc) / sc END AS z_surface_covered,
  CASE WHEN sr > 0 THEN (rooms - mr) / sr END AS z_rooms,
  CASE WHEN sb > 0 THEN (bedrooms - mb) / sb END AS z_bedrooms,
  CASE WHEN sh > 0 THEN (bathrooms - mh) / sh END AS z_bathrooms
FROM clean, s
"""
)

REFERENCE_PRICE_LOOKUP_SQL = """
SELECT l.id, l.l3, coalesce(r.precio_m2, 1630.0) AS precio_m2, r.precio_m2 IS NOT NULL AS matched
FROM listings l LEFT JOIN reference_prices r ON l.l3 = r.barrio
"""

SALE_SEGMENT_SQL = """
SELECT id, l3, property_type, price FROM listings
WHERE ad_type = 'Propiedad' AND currency = 'USD' AND l2 = 'Ciudad Capital' AND operation_type = 'Venta'
  AND property_type IN ('Casa', 'Departamento', 'Cochera')
  AND l3 IS NOT NULL AND l3 NOT IN ('Astillero', 'Recodo', 'Villa Ceibo')
"""

COORDINATE_OUTLIERS_SQL = """
WITH p AS (SELECT id, lon AS latitude, lat AS longitude FROM listings WHERE lat IS NOT NULL AND lon IS NOT NULL),
f AS (SELECT *, (latitude > -34 OR latitude < -35) AS bad_lat, (longitude > -58 OR longitude < -59) AS bad_lon FROM p)
SELECT id, latitude, longitude,
       CASE WHEN bad_lat AND bad_lon THEN 'both' WHEN bad_lat THEN 'lat' ELSE 'lon' END AS reason
FROM f WHERE bad_lat OR bad_lon
"""

EXCLUDE_EXPENSIVE_M2_SQL = """
SELECT id, price, surface_covered FROM listings
WHERE NOT coalesce(CASE WHEN surface_covered <> 0 THEN price / surface_covered END > 15000, false)
"""

COMPLETE_CASES_SQL = """
SELECT id, price, surface_total, surface_covered, rooms, bedrooms, bathrooms, lat, lon FROM listings
WHERE price IS NOT NULL AND surface_total IS NOT NULL AND surface_covered IS NOT NULL AND rooms IS NOT NULL
  AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND NOT isnan(price) AND NOT isnan(surface_total) AND NOT isnan(surface_covered) AND NOT isnan(lat) AND NOT isnan(lon)
"""

REMOVE_NAMED_LISTINGS_SQL = """
WITH firsts AS (
  SELECT min(id) AS first_id, ad_type, start_date, end_date, created_on, lat, lon, l1, l2, l3, rooms, bedrooms,
         bathrooms, surface_total, surface_covered, price, currency, title, description, property_type, operation_type
  FROM listings GROUP BY ALL)
SELECT id, l3, price FROM listings
WHERE id <> (SELECT min(id) FROM listings)
  AND id IN (SELECT first_id FROM firsts)
"""

STACK_LISTING_SETS_SQL = """
SELECT 'train' AS source, id, l3, price, surface_total FROM listings
UNION ALL
SELECT 'test', id, l3, CAST(NULL AS DOUBLE), surface_total FROM listings_unpriced
"""

NEIGHBOURHOOD_LISTS_SQL = """
SELECT DISTINCT 'train' AS source, l3 FROM listings WHERE l2 = 'Ciudad Capital'
UNION ALL
SELECT DISTINCT 'test', l3 FROM listings_unpriced WHERE l2 = 'Ciudad Capital'
"""

AVERAGE_RANK_SQL = f"""
WITH d AS ({DISTRICT_INPUT_SQL})
SELECT id, precio_m2,
       (rank() OVER (ORDER BY precio_m2)) - 1 + (count(*) OVER (PARTITION BY precio_m2) + 1) / 2.0 AS rank
FROM d WHERE precio_m2 IS NOT NULL
"""
