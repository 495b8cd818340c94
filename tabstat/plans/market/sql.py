"""Reference DuckDB queries over the input tables, used by the tests to validate the market jobs.

Jobs that need distribution functions, decompositions or iteration have no reference query.
"""

_DISTINCT_CTE = "listing AS (SELECT DISTINCT * FROM ph_listings)"

_VALID_CTE = f"""{_DISTINCT_CTE}, plausible AS (
    SELECT * FROM (SELECT * REPLACE (lon AS lat, lat AS lon) FROM listing) WHERE lat <= -34 AND surface_total <= 5000
)"""

_COMPLETE_CTE = f"""{_VALID_CTE}, complete AS (
    SELECT * FROM plausible WHERE lon + rooms + surface_covered + price IS NOT NULL
)"""

_CLEAN_CTE = f"""{_VALID_CTE}, ordered AS (
    SELECT * REPLACE (
        CASE WHEN surface_covered > surface_total THEN surface_covered ELSE surface_total END AS surface_total,
        CASE WHEN surface_covered > surface_total THEN surface_total ELSE surface_covered END AS surface_covered,
        coalesce(bathrooms, 1) AS bathrooms,
        coalesce(bedrooms, CASE WHEN rooms > 1 THEN rooms - 1 END) AS bedrooms
    ) FROM plausible
), filled AS (
    SELECT * REPLACE (
        coalesce(surface_covered, surface_total * (
            SELECT median(surface_covered / surface_total) FROM ordered WHERE surface_covered * surface_total != 0
        )) AS surface_covered,
        coalesce(rooms, bedrooms + 1, CASE WHEN bathrooms = 1 THEN 1 WHEN bathrooms > 1 THEN bathrooms + 1 END) AS rooms
    ) FROM ordered
), clean AS (
    SELECT * REPLACE (coalesce(bedrooms,
        CASE WHEN rooms = 1 AND bathrooms = 1 THEN 1 WHEN rooms > 1 AND bathrooms > 1 THEN rooms - 1 END) AS bedrooms
    ) FROM filled
)"""

_ENRICHED_CTE = f"""{_CLEAN_CTE}, patched AS (
    SELECT clean.* REPLACE (coalesce(patch.l3, clean.l3) AS l3) FROM clean LEFT JOIN (
        SELECT id, arg_max(l3, patch_no) AS l3 FROM listing_patches WHERE l3 IS NOT NULL GROUP BY id
    ) AS patch USING (id)
), enriched AS (
    SELECT id, l3, lat, lon, rooms, bedrooms, bathrooms, surface_total, surface_covered, price,
        barrio_corregido, comuna, zona, precio_m2::DOUBLE AS list_price_m2,
        surface_covered + 0.5 * (surface_total - surface_covered) AS standard_area,
        price / nullif(standard_area, 0) AS unit_price
    FROM patched LEFT JOIN neighbourhoods AS n ON l3 = n.barrio LEFT JOIN neighbourhood_prices AS p ON l3 = p.barrio
)"""

_UNIT_PRICES_CTE = f"""{_DISTINCT_CTE}, unit_prices AS (
    SELECT id, comuna, 2 * price / (surface_total + surface_covered) AS unit_price, price
    FROM listing JOIN neighbourhoods ON l3 = barrio WHERE price IS NOT NULL AND surface_total + surface_covered != 0
)"""

COMPLETE_LISTINGS_SQL = f"WITH {_COMPLETE_CTE} SELECT * FROM complete ORDER BY id"

DISTRICT_UNIT_PRICES_SQL = (
    f"WITH {_UNIT_PRICES_CTE} SELECT * FROM unit_prices ORDER BY id"
)

PH_LISTINGS_CLEAN_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"

DISTRICT_LISTINGS_EXPORT_SQL = f"WITH {_ENRICHED_CTE} SELECT * FROM enriched"

DISTRICT_PRICE_REPORT_SQL = f"""
WITH {_ENRICHED_CTE}, wide AS (
    SELECT comuna, COLUMNS('^(l[ao][tn]|.*rooms|surface_.*|standard_area|.*price.*)$')::DOUBLE
    FROM (SELECT DISTINCT comuna FROM neighbourhoods) LEFT JOIN enriched USING (comuna)
)
SELECT comuna, variable, count(value) AS n, min(value) AS minimum, max(value) AS maximum, avg(value) AS mean,
    var_samp(value) AS variance, stddev_samp(value) AS sd
FROM wide UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (comuna)))) GROUP BY ALL
"""

LISTING_EXPLORATION_REPORT_SQL = f"""
WITH {_CLEAN_CTE}, wide AS (
    SELECT COLUMNS('^(lat|lon|.*rooms|surface_.*|price)$')::DOUBLE FROM clean
), centred AS (
    SELECT *, value - avg(value) OVER same AS gap, abs(value - median(value) OVER same) AS deviation,
        count(*) OVER (PARTITION BY variable, value) AS frequency
    FROM wide UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(*))) WINDOW same AS (PARTITION BY variable)
)
SELECT variable, count(value) AS n, min(value) AS minimum, max(value) AS maximum, avg(value) AS mean,
    median(value) AS median, first(value ORDER BY frequency DESC, value) FILTER (value IS NOT NULL) AS mode,
    var_samp(value) AS variance, stddev_samp(value) AS sd, sd / nullif(mean, 0) AS cv,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, q3 - q1 AS iqr,
    1.4826 * median(deviation) AS mad,
    avg(gap ^ 3) / nullif(var_pop(value), 0) ^ 1.5 AS skewness, avg(gap ^ 4) / nullif(var_pop(value), 0) ^ 2 AS kurtosis
FROM centred GROUP BY variable
"""

LISTING_CLEANING_AUDIT_SQL = f"""
WITH {_VALID_CTE}, findings AS (
    SELECT (SELECT count(*) FROM ph_listings) AS delivered,
        (SELECT count(*) - count(DISTINCT id) FROM ph_listings) AS repeated,
        count(*) AS kept, (SELECT count(*) FROM listing) - kept AS implausible,
        count(*) FILTER (surface_covered > surface_total) AS exchanged_areas,
        kept - count(surface_covered) AS missing_surface_covered, kept - count(rooms) AS missing_rooms,
        kept - count(bedrooms) AS missing_bedrooms, kept - count(bathrooms) AS missing_bathrooms,
        kept - count(price) AS missing_price
    FROM plausible
)
SELECT * FROM findings UNPIVOT (listings FOR finding IN (COLUMNS(*)))
"""

EXPENSIVE_LISTINGS_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT id, l3, comuna, rooms, surface_total, price, unit_price, row_number() OVER (ORDER BY price DESC, id) AS position
FROM enriched WHERE price >= 400000
"""

LISTING_SAMPLE_SQL = f"""
WITH {_DISTINCT_CTE}
SELECT id, l3, lat, lon, rooms, bedrooms, bathrooms, surface_total, surface_covered, price,
    (row_number() OVER (ORDER BY md5('893:' || id), id))::INTEGER AS draw
FROM listing QUALIFY draw <= 500
"""

LISTINGS_DROP_BY_POSITION_SQL = f"""
WITH {_DISTINCT_CTE}, numbered AS (SELECT *, row_number() OVER (ORDER BY id) AS old_position FROM listing)
SELECT id, old_position, row_number() OVER (ORDER BY id) AS new_position, l3, price
FROM numbered WHERE old_position NOT IN (1, 305)
"""

KEYWORD_FLAG_FREQUENCIES_SQL = f"""
WITH {_DISTINCT_CTE}
SELECT keyword, count(flag) AS n, count(*) FILTER (flag = 1) AS frequency, 100 * frequency / nullif(n, 0) AS percent
FROM listing UNPIVOT INCLUDE NULLS (
    flag FOR keyword IN (luminoso, reciclado, expensas, espectacular, quincho, terraza, escalera, galeria)
) GROUP BY keyword
"""

NEIGHBOURHOOD_FREQUENCIES_SQL = f"""
WITH {_DISTINCT_CTE}, ranked AS (
    SELECT l3, count(*) AS frequency, sum(count(*)) OVER () AS total,
        row_number() OVER (ORDER BY count(*) DESC, l3) AS rank
    FROM listing WHERE l3 IS NOT NULL GROUP BY l3
), sliced AS (
    SELECT *, 10000 * sum(frequency) OVER (PARTITION BY least(rank, 13)) AS scaled FROM ranked
)
SELECT l3, frequency, 100 * frequency / total AS percent, rank,
    CASE WHEN rank <= 12 THEN l3 ELSE 'Otros barrios' END AS slice,
    (scaled // total + (2 * (scaled % total) + scaled // total % 2 > total)::INTEGER) / 100 AS slice_percent
FROM sliced
"""

CORRELATION_MATRIX_SQL = f"""
WITH {_COMPLETE_CTE}, wide AS (
    SELECT id, COLUMNS('^(lat|lon|.*rooms|surface_.*|price)$')::DOUBLE
    FROM complete WHERE bedrooms + bathrooms IS NOT NULL
), long AS (SELECT * FROM wide UNPIVOT (value FOR variable IN (COLUMNS(* EXCLUDE (id)))))
SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS n, corr(a.value, b.value) AS correlation
FROM long AS a JOIN long AS b USING (id) GROUP BY ALL
"""

LISTING_HISTOGRAMS_SQL = f"""
WITH {_DISTINCT_CTE}, long AS (
    SELECT * FROM (SELECT COLUMNS('^(price|.*rooms)$')::DOUBLE FROM listing)
    UNPIVOT (value FOR variable IN (COLUMNS(*)))
), ranges AS (
    SELECT variable, min(value) AS low, max(value) - low AS span,
        CASE WHEN span = 0 THEN 1 ELSE ceil(log2(count(*)))::INTEGER + 1 END AS bins
    FROM long GROUP BY variable
), layout AS (
    SELECT variable, bins, bin::INTEGER AS bin,
        low + bin * span / bins AS lower_edge, low + (bin + 1) * span / bins AS upper_edge
    FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges)
)
SELECT variable, bin, lower_edge, upper_edge, count(*) FILTER (
        (bin = 0 OR value - lower_edge > 1e-9) AND (bin = bins - 1 OR value - upper_edge <= 1e-9)
    ) AS frequency
FROM layout JOIN long USING (variable) GROUP BY ALL
"""

DISTRICT_PRICE_HISTOGRAMS_SQL = f"""
WITH {_UNIT_PRICES_CTE}, long AS (
    SELECT * FROM unit_prices UNPIVOT (value FOR variable IN (unit_price, price))
), layout AS (
    SELECT variable, bin::INTEGER AS bin, low + bin * span / 50 AS lower_edge, low + (bin + 1) * span / 50 AS upper_edge
    FROM (
        SELECT *, unnest(range(50)) AS bin
        FROM (SELECT variable, min(value) AS low, max(value) - low AS span FROM long GROUP BY variable)
    )
)
SELECT comuna, variable, bin, lower_edge, upper_edge, count(*) FILTER (
        (bin = 0 OR value - lower_edge > 1e-9) AND (bin = 49 OR value - upper_edge <= 1e-9)
    ) AS frequency
FROM layout JOIN long USING (variable) GROUP BY ALL
"""

DISTRICT_BOX_STATS_SQL = f"""
WITH {_UNIT_PRICES_CTE}, boxes AS (
    SELECT comuna, count(*) AS n, quantile_cont(unit_price, 0.25) AS q1, median(unit_price) AS median,
        quantile_cont(unit_price, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM unit_prices GROUP BY comuna
)
SELECT comuna, n, q1, median, q3,
    min(unit_price) FILTER (unit_price >= low) AS whisker_low,
    max(unit_price) FILTER (unit_price <= high) AS whisker_high,
    count(*) FILTER (unit_price < low) AS outliers_low, count(*) FILTER (unit_price > high) AS outliers_high
FROM unit_prices JOIN boxes USING (comuna) GROUP BY ALL
"""


def _build_binning_cte(table: str, n_bins: int) -> str:
    return f"""ranged AS (
    SELECT *, min(value) OVER same AS low, max(value) OVER same - low AS span
    FROM (SELECT id, COLUMNS('^(lat|lon|rooms|surface_.*|price)$')::DOUBLE FROM {table})
    UNPIVOT (value FOR variable IN (COLUMNS(* EXCLUDE (id)))) WINDOW same AS (PARTITION BY variable)
), binned AS (
    SELECT id, variable, len([i FOR i IN range(1, {n_bins}) IF value - (low + i * span / {n_bins}) > 1e-9])::INT AS bin,
        list_position(['lat', 'lon', 'rooms', 'surface_total', 'surface_covered', 'price'], variable) AS place
    FROM ranged
)"""


PAIR_DENSITY_GRID_SQL = f"""
WITH {_COMPLETE_CTE}, placed AS (SELECT * FROM complete JOIN neighbourhoods ON l3 = barrio), {_build_binning_cte("placed", 50)}
SELECT x.variable AS variable_x, y.variable AS variable_y, comuna, x.bin AS x_bin, y.bin AS y_bin, count(*) AS frequency
FROM binned AS x JOIN binned AS y USING (id) JOIN placed USING (id) WHERE x.place < y.place GROUP BY ALL
"""

PRICE_AREA_CROSSTAB_SQL = f"""
WITH {_COMPLETE_CTE}, {_build_binning_cte("complete", 3)}, bands AS (
    SELECT id, max(bin) FILTER (variable = 'price') AS price_bin,
        max(bin) FILTER (variable = 'surface_total') AS area_bin
    FROM binned GROUP BY id
), cells AS (
    SELECT price_bin, area_bin, count(id) AS frequency,
        (sum(count(id)) OVER (PARTITION BY price_bin))::BIGINT AS row_total,
        (sum(count(id)) OVER (PARTITION BY area_bin))::BIGINT AS column_total, nullif(sum(count(id)) OVER (), 0) AS n
    FROM (SELECT (range // 3)::INTEGER AS price_bin, (range % 3)::INTEGER AS area_bin FROM range(9))
    LEFT JOIN bands USING (price_bin, area_bin) GROUP BY price_bin, area_bin
)
SELECT * EXCLUDE (n), frequency / n AS total_share, frequency / nullif(row_total, 0) AS row_share,
    row_total * column_total / n AS expected
FROM cells
"""
