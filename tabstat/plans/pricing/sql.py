"""DuckDB reference queries over the input tables, used by the tests to validate the pricing jobs."""

from tabstat.sources.tables import KEYWORDS


def _build_location_cleanup_sql(source_table: str) -> str:
    """Build a subquery that swaps and median-imputes lat/lon, and fills null total and covered areas from each other."""
    return f"""(
    SELECT * REPLACE (coalesce(lat, median(lat) OVER ()) AS lat, coalesce(lon, median(lon) OVER ()) AS lon) FROM (
        SELECT * REPLACE (
            coalesce(lon, CASE WHEN l3 IS NOT NULL THEN median(lon) OVER (PARTITION BY l3) END) AS lat,
            coalesce(lat, CASE WHEN l3 IS NOT NULL THEN median(lat) OVER (PARTITION BY l3) END) AS lon,
            coalesce(surface_total, surface_covered) AS surface_total,
            coalesce(surface_covered, surface_total) AS surface_covered
        ) FROM {source_table}
    )
)"""


_TRAINING_CTE = f"""sales AS (
    SELECT min(id) AS id, * EXCLUDE (id) FROM listings
    WHERE ad_type = 'Propiedad' AND currency = 'USD' AND l2 = 'Capital Federal' AND operation_type = 'Venta'
        AND property_type IN ('Casa', 'Departamento', 'Cochera') AND l3 IN (SELECT l3 FROM listings_to_price)
    GROUP BY ALL
), training AS (
    SELECT * FROM (
        SELECT id, l3, property_type, lat, lon, greatest(s.surface_total, s.surface_covered) AS surface_total,
            least(s.surface_total, s.surface_covered) AS surface_covered, price
        FROM {_build_location_cleanup_sql("sales")} AS s
    ) WHERE surface_covered != 0 AND surface_total > 5 AND surface_total < 1400 AND price > 1 AND price < 30000000
), unit_prices AS (
    SELECT l3, median(price / surface_covered) AS m2_covered, median(price / surface_total) AS m2_total
    FROM training GROUP BY l3
)"""

_PATCHED_CTE = """patched AS (
    SELECT advert.* REPLACE (
        coalesce(patch.l3, advert.l3) AS l3,
        coalesce(patch.property_type, advert.property_type) AS property_type,
        coalesce(patch.surface_covered, advert.surface_covered) AS surface_covered
    ), last_patch_no
    FROM listings_to_price AS advert LEFT JOIN (
        SELECT id, max(patch_no) AS last_patch_no, arg_max(COLUMNS(* EXCLUDE (id, patch_no)), patch_no)
        FROM listing_patches GROUP BY id
    ) AS patch USING (id)
)"""

_BASE_FEATURES_SQL = """id, lat, lon, surface_total, surface_covered,
    property_type IS NOT DISTINCT FROM 'Casa' AS is_house,
    property_type IS NOT DISTINCT FROM 'Cochera' AS is_garage,
    property_type IS NOT DISTINCT FROM 'Departamento' AS is_flat"""

_SOURCES_CTE = """adverts AS (
    SELECT 'train' AS source, * FROM listings UNION ALL SELECT 'test', * FROM listings_to_price
)"""

PRICE_TRAINING_LISTINGS_SQL = f"WITH {_TRAINING_CTE} SELECT * FROM training"

PRICE_TRAINING_FEATURES_SQL = f"""
WITH {_TRAINING_CTE}
SELECT {_BASE_FEATURES_SQL}, coalesce(precio_m2::DOUBLE, median(precio_m2) OVER (), 1630) AS list_price_m2,
    m2_covered, m2_total, price
FROM training JOIN unit_prices USING (l3) LEFT JOIN neighbourhood_prices ON l3 = barrio
WHERE price / surface_covered <= 15000
"""

PRICE_FEATURES_BY_FIT_SQL = f"""
WITH {_TRAINING_CTE}, dealt AS (
    SELECT *, (row_number() OVER (ORDER BY md5('42:' || id)) - 1) % 10 AS fold
    FROM training LEFT JOIN neighbourhood_prices ON l3 = barrio
), fits AS (
    SELECT *, CASE WHEN fit != fold THEN price END AS known FROM (SELECT *, unnest(range(10)) AS fit FROM dealt)
)
SELECT fit, fold, {_BASE_FEATURES_SQL},
    coalesce(precio_m2::DOUBLE, median(precio_m2) FILTER (known / surface_covered <= 15000) OVER whole, 1630)
        AS list_price_m2,
    coalesce(median(known / surface_covered) OVER place, median(known / surface_covered) OVER whole) AS m2_covered,
    coalesce(median(known / surface_total) OVER place, median(known / surface_total) OVER whole) AS m2_total, price
FROM fits WINDOW whole AS (PARTITION BY fit), place AS (PARTITION BY fit, l3)
QUALIFY price / surface_covered <= 15000
"""

SEGMENT_COVARIANCES_SQL = """
WITH offers AS (
    SELECT l2, l3, operation_type, currency, date_trunc('month', created_on)::DATE AS month, property_type,
        2 * price / (surface_total + surface_covered) AS x, price AS y
    FROM (SELECT DISTINCT * EXCLUDE (id) FROM listings)
    WHERE surface_total > 5 AND surface_total < 1400 AND surface_covered > 0 AND price > 1 AND price < 30000000
), moments AS (
    SELECT l2, l3, operation_type, currency, month, property_type, count(*) AS n, list([x, y]) AS prices,
        var_samp(x) AS xx, covar_samp(x, y) AS xy, var_samp(y) AS yy,
        CASE WHEN count(*) >= 3 AND stddev(x) >= 1e-6 * avg(x) AND stddev(y) >= 1e-6 * avg(y)
            AND corr(x, y) ^ 2 <= 0.999999 THEN count(*) - 1 END AS v
    FROM offers WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (xx, xy, yy, v), v IS NOT NULL AS invertible, count(v) OVER segment AS types,
    (sum(v) OVER segment * ln(
        (sum(v * xx) OVER segment * sum(v * yy) OVER segment - sum(v * xy) OVER segment ^ 2) / sum(v) OVER segment ^ 2
    ) - sum(CASE WHEN v > 0 THEN v * ln(xx * yy - xy * xy) END) OVER segment)
    * (1 - 13 / (18 * nullif(count(v) OVER segment - 1, 0)) * (sum(1 / v) OVER segment - 1 / sum(v) OVER segment))
        AS box_statistic
FROM moments WINDOW segment AS (PARTITION BY l2, l3, operation_type, currency, month)
"""

PRICE_SCORING_FEATURES_SQL = f"""
WITH {_TRAINING_CTE}, {_PATCHED_CTE}
SELECT {_BASE_FEATURES_SQL}, coalesce(precio_m2::DOUBLE, 1630) AS list_price_m2,
    coalesce(m2_covered, median(m2_covered) OVER ()) AS m2_covered,
    coalesce(m2_total, median(m2_total) OVER ()) AS m2_total
FROM {_build_location_cleanup_sql("patched")} LEFT JOIN unit_prices USING (l3) LEFT JOIN neighbourhood_prices ON l3 = barrio
"""

LISTING_PATCHES_MERGE_SQL = f"WITH {_PATCHED_CTE} SELECT id, l3, property_type, surface_covered, last_patch_no FROM patched"

KEYWORD_FLAGS_SQL = f"""
SELECT id, {", ".join(f"contains(lower(description), '{word}')::INTEGER AS {word}" for word in KEYWORDS)},
    coalesce({" + ".join(KEYWORDS)}, 0) AS keyword_count
FROM listings
"""

LISTING_PRICE_RANKS_SQL = """
SELECT id, price, row_number() OVER ascending AS position,
    rank() OVER (ORDER BY price) + (count(*) OVER (PARTITION BY price) - 1) / 2 AS mid_rank,
    sum(price) OVER ascending / sum(price) OVER () AS cumulative_share
FROM listings WHERE currency = 'USD' AND operation_type = 'Venta' AND price > 0
WINDOW ascending AS (ORDER BY price, id)
"""

LISTING_FOLDS_SQL = """
SELECT id, ((row_number() OVER (ORDER BY md5('42:' || id), id) - 1) % 10)::INTEGER AS fold FROM listings
"""

NEIGHBOURHOOD_LISTS_EXPORT_SQL = f"""
WITH {_SOURCES_CTE} SELECT DISTINCT source, coalesce(l3, 'nan') AS name FROM adverts WHERE l2 = 'Capital Federal'
"""

PROPERTY_TYPE_FREQUENCIES_SQL = f"""
WITH {_SOURCES_CTE}
SELECT source, property_type, count(*) AS frequency,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY source) AS percent
FROM adverts WHERE property_type IS NOT NULL GROUP BY source, property_type
"""

ADVERT_AREA_BOX_STATS_SQL = f"""
WITH {_TRAINING_CTE}, areas AS (
    SELECT 'train' AS source, surface_total AS area FROM training
    UNION ALL SELECT 'test', surface_total FROM listings_to_price WHERE surface_total IS NOT NULL
), boxes AS (
    SELECT source, count(*) AS n, quantile_cont(area, 0.25) AS q1, median(area) AS median,
        quantile_cont(area, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM areas GROUP BY source
)
SELECT source, n, q1, median, q3,
    min(area) FILTER (area >= low) AS whisker_low, max(area) FILTER (area <= high) AS whisker_high,
    count(*) FILTER (area < low) AS outliers_low, count(*) FILTER (area > high) AS outliers_high
FROM areas JOIN boxes USING (source) GROUP BY ALL
"""

ADVERT_QUARANTINE_SQL = """
WITH originals AS (SELECT min(id) AS id, * EXCLUDE (id) FROM listings GROUP BY ALL), repaired AS (
    SELECT *, greatest(surface_total, surface_covered) AS total, least(surface_total, surface_covered) AS covered
    FROM listings
), judged AS (
    SELECT *, CASE
        WHEN id NOT IN (SELECT id FROM originals) THEN 'repost'
        WHEN (ad_type = 'Propiedad' AND currency = 'USD' AND l2 = 'Capital Federal' AND operation_type = 'Venta'
            AND property_type IN ('Casa', 'Departamento', 'Cochera')) IS NOT TRUE THEN 'segment'
        WHEN l3 IS NULL THEN 'no_neighbourhood'
        WHEN l3 NOT IN (SELECT l3 FROM listings_to_price WHERE l3 IS NOT NULL) THEN 'excluded_neighbourhood'
        WHEN price IS NULL THEN 'no_price'
        WHEN 0 IN (total, covered) THEN 'zero_area'
        WHEN total IS NULL OR total <= 5 OR total >= 1400 THEN 'area_range'
        WHEN price <= 1 OR price >= 30000000 THEN 'price_range'
        WHEN price / covered > 15000 THEN 'unit_price'
    END AS reason FROM repaired
)
SELECT id, reason, l3, property_type, surface_total, surface_covered, price FROM judged WHERE reason IS NOT NULL
"""

PH_LISTINGS_EXTRACT_SQL = f"""
SELECT id, l3, lat, lon, rooms, bedrooms, bathrooms, surface_total, surface_covered, price,
    {", ".join(f"contains(lower(description), '{word}')::INT AS {word}" for word in KEYWORDS)}, currency
FROM listings WHERE l1 = 'Argentina' AND l2 = 'Capital Federal' AND property_type = 'PH' AND operation_type = 'Venta'
"""
