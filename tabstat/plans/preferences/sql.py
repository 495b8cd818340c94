"""DuckDB reference queries over the input tables, used by the tests to validate the preference jobs."""

from tabstat.sources.tables import VOTE_COLUMNS


def _build_numeric_cast(column: str, sql_type: str = "DOUBLE") -> str:
    return rf"CASE WHEN regexp_full_match({column}, ' *[0-9]+(\.[0-9]+)? *') THEN {column}::{sql_type} END"


_DEDUPLICATED_BOOKS_CTE = """first_lines AS (
    SELECT * FROM books QUALIFY row_number() OVER (PARTITION BY id_libro ORDER BY line_no) = 1
)"""

_CLEAN_BOOKS_CTE = f"""{_DEDUPLICATED_BOOKS_CTE}, typed AS (
    SELECT *, coalesce({_build_numeric_cast("rating_value")}, (SELECT avg({_build_numeric_cast("rating_value")}) FROM books)) AS rating,
        [{", ".join(map(_build_numeric_cast, VOTE_COLUMNS))}] AS votes,
        coalesce({_build_numeric_cast("anio_edicion")}, median({_build_numeric_cast("anio_edicion")}) OVER ()) AS year
    FROM first_lines
), deciles AS (
    SELECT DISTINCT round(edge, 9) AS edge, lowest FROM (
        SELECT unnest(quantile_cont(year, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS edge, min(year) AS lowest
        FROM typed
    )
), clean_books AS (
    SELECT book.id_libro, lower(donor.titulo) AS title, lower(coalesce(donor.autor, 'autor_desconocido')) AS author,
        lower(book.editorial) AS publisher, coalesce(genre, donor.genero, 'generolit_desconocido') AS genre,
        rating, votes, year, (SELECT count(*)::INTEGER FROM deciles WHERE edge > lowest AND edge < year) AS year_bin
    FROM typed AS book
    JOIN first_lines AS donor ON donor.id_libro = CASE
        WHEN book.titulo IS NULL AND book.id_libro || '-2' IN (SELECT id_libro FROM books) THEN book.id_libro || '-2'
        ELSE book.id_libro END
    LEFT JOIN genre_recodes ON spelling = coalesce(donor.genero, 'generolit_desconocido')
)"""

_ENRICHED_CTE = f"""{_CLEAN_BOOKS_CTE}, clean_readers AS (
    SELECT id_lector, genero AS gender,
        coalesce(nullif(nacimiento, 1910)::DOUBLE, median(nullif(nacimiento, 1910)) OVER ()) AS birth_year
    FROM readers
), enriched AS (
    SELECT * FROM (
        SELECT 'train' AS subset, * FROM opinions WHERE id_lector IN (SELECT id_lector FROM opinions_to_predict)
        UNION ALL SELECT 'test', *, NULL FROM opinions_to_predict
    ) LEFT JOIN clean_readers USING (id_lector) LEFT JOIN clean_books USING (id_libro)
)"""

_OPINION_ATTRIBUTES_CTE = f"""{_DEDUPLICATED_BOOKS_CTE}, described AS (
    SELECT subset, id_lector, id_libro, label, lower(titulo) AS title, lower(autor) AS author,
        lower(editorial) AS publisher, coalesce(genre, genero) AS genre,
        coalesce(genero, 'generolit_desconocido') AS genre_label,
        {_build_numeric_cast("rating_value", "DECIMAL(38, 20)")} AS rating,
        count(label) OVER (PARTITION BY id_lector) AS activity
    FROM (SELECT 'train' AS subset, * FROM opinions UNION ALL SELECT 'test', *, NULL FROM opinions_to_predict)
    LEFT JOIN first_lines USING (id_libro) LEFT JOIN genre_recodes ON genero = spelling
), rated AS (SELECT * FROM described WHERE subset = 'train' AND rating IS NOT NULL)"""

BOOKS_CLEAN_SQL = f"WITH {_CLEAN_BOOKS_CTE} SELECT * FROM clean_books"

OPINIONS_ENRICHED_SQL = f"WITH {_ENRICHED_CTE} SELECT * FROM enriched"

OPINION_ATTRIBUTES_SQL = f"WITH {_OPINION_ATTRIBUTES_CTE} SELECT * FROM described"

READER_OVERLAP_SQL = """
SELECT id_lector, CASE WHEN a.n IS NULL THEN 'test_only' WHEN b.n IS NULL THEN 'train_only' ELSE 'both' END AS status,
    coalesce(a.n, 0) AS n_train, coalesce(b.n, 0) AS n_test
FROM (SELECT id_lector, count(*) AS n FROM opinions GROUP BY ALL) AS a
FULL JOIN (SELECT id_lector, count(*) AS n FROM opinions_to_predict GROUP BY ALL) AS b USING (id_lector)
"""

AUTHOR_CODES_SQL = f"""
WITH {_DEDUPLICATED_BOOKS_CTE}
SELECT id_libro, lower(autor) AS author,
    CASE WHEN autor IS NOT NULL THEN dense_rank() OVER (ORDER BY lower(autor) NULLS LAST) - 1 END AS code
FROM first_lines WHERE id_libro IN (SELECT id_libro FROM opinions)
"""

OPINION_CLASS_WEIGHTS_SQL = """
SELECT *, count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM opinions
"""

OPINION_STRATIFIED_SPLIT_SQL = """
SELECT id_lector, id_libro, label, CASE
    WHEN 2 * row_number() OVER (PARTITION BY label ORDER BY md5(concat_ws(':', 42, id_lector, id_libro, label, copy)))
        <= count(*) OVER (PARTITION BY label) THEN 'train' ELSE 'test' END AS subset
FROM (SELECT *, row_number() OVER (PARTITION BY id_lector, id_libro, label) AS copy FROM opinions)
"""

_COUNT_KEYS = {
    "genre": "genre",
    "title": "title",
    "author": "author",
    "reader_genre": "id_lector, genre",
    "reader_author": "id_lector, author",
    "reader_publisher": "id_lector, publisher",
    "reader_year": "id_lector, year_bin",
}
_NON_ZERO_COUNTS = ", ".join(
    f"nullif(count({keys.split()[-1]}) FILTER (label = {label}) OVER (PARTITION BY {keys}), 0) AS {name}_{label}"
    for name, keys in _COUNT_KEYS.items()
    for label in (1, 0)
)
_IMPUTED_COUNTS = ", ".join(
    (
        f"coalesce({name}_{label}, 0) AS {name}_{label}"
        if name.endswith(("genre", "year"))
        else f"coalesce({name}_{label}, floor(avg({name}_{label}) FILTER (subset = 'train') OVER ()), 0)::BIGINT"
        f" AS {name}_{label}"
    )
    for name in _COUNT_KEYS
    for label in (1, 0)
)

PREFERENCE_LABEL_COUNTS_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT DISTINCT subset, id_lector, id_libro, {_IMPUTED_COUNTS} FROM (SELECT *, {_NON_ZERO_COUNTS} FROM enriched)
"""

PREFERENCE_DUMMIES_SQL = f"""
WITH {_ENRICHED_CTE}, levels AS (
    SELECT list_sort(list_distinct(coalesce(list(gender), [])))[2:] AS genders,
        list_sort(list_distinct(coalesce(list(genre), []))) AS genres
    FROM enriched WHERE subset = 'train'
)
SELECT DISTINCT subset, id_lector, id_libro,
    [(name IS NOT DISTINCT FROM gender)::INTEGER FOR name IN genders] AS gender_flags,
    [(name IS NOT DISTINCT FROM genre)::INTEGER FOR name IN genres] AS genre_flags
FROM enriched, levels
"""


def _build_genre_profile_sql(
    source_table: str, output_column: str, metric_expr: str
) -> str:
    return f"""cells AS (
    SELECT id_lector, genre, sum(label) AS likes, count(*) AS total FROM {source_table} WHERE subset = 'train' GROUP BY ALL
), grid AS (
    SELECT id_lector, nullif(count(label), 0) AS activity,
        unnest((SELECT list_distinct(list(genre)) FROM cells)) AS genre
    FROM {source_table} GROUP BY id_lector
)
SELECT id_lector, genre, CASE WHEN activity > 0 THEN coalesce({metric_expr}, 0) END AS {output_column}
FROM grid LEFT JOIN cells USING (id_lector, genre)"""


READER_GENRE_AFFINITY_SQL = f"""
WITH {_ENRICHED_CTE}, {_build_genre_profile_sql("enriched", "affinity", "(2 * likes - total) * total / activity")}
"""

READER_GENRE_SHARES_SQL = f"WITH {_OPINION_ATTRIBUTES_CTE}, {_build_genre_profile_sql('described', 'share', 'likes / total')}"


def _build_mean_imputed_sql(
    output_column: str, partition_keys: str, metric_expr: str
) -> str:
    return f"""
WITH {_OPINION_ATTRIBUTES_CTE}, encoded AS (
    SELECT *, sum(label) OVER same AS likes, count(label) OVER same AS total,
        CASE WHEN author IS NOT NULL AND total > 0 THEN {metric_expr} END AS known
    FROM described WINDOW same AS (PARTITION BY {partition_keys})
)
SELECT DISTINCT subset, id_lector, id_libro, coalesce(known, avg(known) OVER (PARTITION BY subset)) AS {output_column},
    known IS NULL AS filled
FROM encoded
"""


AUTHOR_LIKE_RATE_SQL = _build_mean_imputed_sql("like_rate", "author", "likes / total")

READER_AUTHOR_WEIGHTED_RATE_SQL = _build_mean_imputed_sql(
    "weighted_rate", "id_lector, author", "(2 * likes - total) * total / activity"
)

OWN_GENRE_AFFINITY_SQL = f"""
WITH {_OPINION_ATTRIBUTES_CTE}
SELECT DISTINCT subset, id_lector, id_libro, genre, CASE WHEN genre IS NOT NULL AND count(label) OVER same > 0
    THEN sum(2 * label - 1) OVER same * count(label) OVER same / activity ELSE 0 END AS affinity
FROM described WINDOW same AS (PARTITION BY id_lector, genre)
"""


def _build_top_profile_sql(category: str, top_n: int, metric_expr: str) -> str:
    return f"""
WITH {_OPINION_ATTRIBUTES_CTE}, leaders AS (
    SELECT {category}, (row_number() OVER (ORDER BY count(*) DESC, {category}))::INTEGER AS {category}_rank
    FROM described WHERE subset = 'train' AND {category} IS NOT NULL GROUP BY {category}
)
SELECT id_lector, {category}, {category}_rank, {metric_expr}
FROM described JOIN leaders USING ({category}) WHERE subset = 'train' AND {category}_rank <= {top_n} GROUP BY ALL
"""


READER_TOP_AUTHOR_SHARES_SQL = _build_top_profile_sql(
    "author", 500, "avg(label) AS share"
)

READER_TOP_TITLE_AFFINITY_SQL = _build_top_profile_sql(
    "title", 1500, "sum(2 * label - 1) * count(*) / max(activity) AS affinity"
)

RATING_ROC_CURVE_SQL = f"""
WITH {_OPINION_ATTRIBUTES_CTE}, curve AS (
    SELECT DISTINCT rating, sum(label) OVER down AS tp, sum(1 - label) OVER down AS fp,
        sum(label) OVER () AS likes, sum(1 - label) OVER () AS dislikes
    FROM rated WINDOW down AS (ORDER BY rating DESC)
)
SELECT rating::VARCHAR::DOUBLE AS rating, rating::VARCHAR::DOUBLE / 10 AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
    tp / nullif(likes, 0) AS tpr, fp / nullif(dislikes, 0) AS fpr, (fp + likes - tp) / (likes + dislikes) AS error_rate
FROM curve
"""

RATING_AUC_BY_GENRE_SQL = f"""
WITH {_OPINION_ATTRIBUTES_CTE}, ranked AS (
    SELECT genre_label, label, rank() OVER (PARTITION BY genre_label ORDER BY rating)
        + (count(*) OVER (PARTITION BY genre_label, rating) - 1) / 2 AS mid_rank
    FROM rated
)
SELECT genre_label AS genre, count(*) FILTER (label = 1) AS likes, count(*) FILTER (label = 0) AS dislikes,
    (sum(label * mid_rank) - likes * (likes + 1) / 2) / nullif(likes * dislikes, 0) AS auc
FROM ranked GROUP BY genre_label
"""

RATING_THRESHOLD_SWEEP_SQL = f"""
WITH {_OPINION_ATTRIBUTES_CTE}, judged AS (
    SELECT label = 1 AS liked, threshold_pct, rating * 10 >= threshold_pct AS predicted
    FROM (SELECT range::INTEGER AS threshold_pct FROM range(10, 96)) LEFT JOIN rated ON true
)
SELECT threshold_pct, count(*) FILTER (liked AND predicted) AS tp, count(*) FILTER (predicted AND NOT liked) AS fp,
    count(*) FILTER (liked AND NOT predicted) AS fn, count(*) FILTER (NOT liked AND NOT predicted) AS tn,
    (tp + tn) / nullif(count(liked), 0) AS accuracy,
    tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM judged GROUP BY threshold_pct
"""
