"""Load, clean and join the book catalogue, readers and opinions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import aggregate, derive, run_in_parallel, select_columns
from tabstat.functions.expressions import array, text
from tabstat.functions.scalars import parse_count, plain_number
from tabstat.operators.binning import with_quantile_bin
from tabstat.operators.cleaning import copy_from_donor, first_per_key, recode
from tabstat.operators.imputation import Imputer, fit_means, fit_medians
from tabstat.operators.joins import join_lookup
from tabstat.operators.reshaping import uncount, union_tagged
from tabstat.scratch import materialize
from tabstat.sources.delimited import read_csv
from tabstat.sources.tables import SCHEMAS, VOTE_COLUMNS, read_table

READER = "id_lector"
BOOK = "id_libro"
LABEL = "label"
SEED = 42

# Placeholders for a missing author, genre or birth year, and the slug suffix that identifies a second edition.
UNKNOWN_AUTHOR = "autor_desconocido"
UNKNOWN_GENRE = "generolit_desconocido"
UNKNOWN_BIRTH_YEAR = 1910
SECOND_EDITION_SUFFIX = "-2"

YEAR_BINS = 10

READER_COLUMNS = ("gender", "birth_year")
BOOK_COLUMNS = (
    "title",
    "author",
    "publisher",
    "genre",
    "rating",
    "votes",
    "year",
    "year_bin",
)

# SQL expressions for the book attributes used by lightweight jobs. Nulls are filled only for the genre label.
ATTRIBUTES = {
    "title": "lower(titulo)",
    "author": "lower(autor)",
    "publisher": "lower(editorial)",
    "genre": "genero",
    "genre_label": f"coalesce(genero, {text(UNKNOWN_GENRE)})",
    "rating_value": "rating_value",
}


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read scraped catalogue CSV files, parsing year, rating and vote count as numbers (null if invalid)."""
    parsers = {
        "anio_edicion": plain_number("anio_edicion"),
        "rating_value": plain_number("rating_value"),
        "rating_count": parse_count("rating_count"),
    }
    catalogue = read_csv(spark, path, SCHEMAS["books"], parsers)
    return select_columns(
        catalogue, ["line_no", BOOK, "titulo", "autor", "genero", "editorial", *parsers]
    )


def load_book_attributes(
    spark: SparkSession, input_dir: str, attribute_names: Sequence[str]
) -> DataFrame:
    """Load the requested ``ATTRIBUTES`` from each book's first catalogue row, recoding 'genre' if requested."""
    attributes = {name: ATTRIBUTES[name] for name in attribute_names}
    catalogue = select_columns(
        read_table(spark, input_dir, "books"), [BOOK, "line_no"], **attributes
    )
    books = first_per_key(catalogue, [BOOK], "line_no").drop("line_no")
    if "genre" in attribute_names:
        books = recode(books, "genre", read_table(spark, input_dir, "genre_recodes"))
    return books


def load_opinions_with_attributes(
    spark: SparkSession, input_dir: str, *attribute_names: str
) -> DataFrame:
    """Join labelled opinions to the requested book attributes, which are null for unmatched books."""
    return join_lookup(
        read_table(spark, input_dir, "opinions"),
        load_book_attributes(spark, input_dir, attribute_names),
        [BOOK],
    )


def load_all_opinions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the labelled opinions (subset 'train') with the pairs to predict (subset 'test', null label)."""
    tables = {"train": "opinions", "test": "opinions_to_predict"}
    return union_tagged(
        {subset: read_table(spark, input_dir, name) for subset, name in tables.items()},
        "subset",
    )


def count_opinions_per_pair(opinions: DataFrame) -> DataFrame:
    """Count total rows (``repeats``), ``likes`` and ``dislikes`` per subset, reader and book."""
    label_aggs = {
        "likes": f"count_if({LABEL} = 1)",
        "dislikes": f"count_if({LABEL} = 0)",
    }
    return aggregate(
        opinions, ["subset", READER, BOOK], repeats="count(*)", **label_aggs
    )


def expand_training_rows(pair_counts: DataFrame) -> DataFrame:
    """Expand stored ``count_opinions_per_pair`` output to one row per 'train' opinion, keeping the other columns."""
    unpivot_expr = f"stack(3, 1, likes, 0, dislikes, int(NULL), repeats - likes - dislikes) AS ({LABEL}, copies)"
    label_counts = pair_counts.filter("subset = 'train'").selectExpr(
        "* EXCEPT (repeats, likes, dislikes)", unpivot_expr
    )
    return uncount(label_counts, "copies").drop("copy")


def load_test_readers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the distinct readers in the test set. The model is trained only on their opinions."""
    return read_table(spark, input_dir, "opinions_to_predict").select(READER).distinct()


def clean_books(
    catalogue: DataFrame,
    genre_recodes: DataFrame,
    columns: Sequence[str] = BOOK_COLUMNS,
) -> DataFrame:
    """Deduplicate the catalogue to the first row per book, with values cast, imputed and recoded.

    A book with no title takes its title, author and genre from its second edition, if there is one.
    Imputation and binning each require a scan of the books, so they are fitted only for the requested ``columns``.
    """
    typed = select_columns(
        catalogue,
        [BOOK, "line_no", "titulo", "autor", "genero", "editorial"],
        rating=plain_number("rating_value"),
        votes=array(map(plain_number, VOTE_COLUMNS)),
        year=plain_number("anio_edicion"),
    )
    books, rating_imputer = run_in_parallel(
        catalogue.sparkSession,
        [
            lambda: materialize(
                first_per_key(
                    typed.drop(*{"rating", "votes"}.difference(columns)),
                    [BOOK],
                    "line_no",
                )
            ),
            lambda: (
                fit_means(typed, ["rating"]) if "rating" in columns else Imputer({})
            ),
        ],
    )
    imputed = rating_imputer.transform(books)
    if "year" in columns or "year_bin" in columns:
        imputed = with_quantile_bin(
            fit_medians(books, ["year"]).transform(imputed),
            "year",
            YEAR_BINS,
            "year_bin",
        )
    second_edition_key = f"concat({BOOK}, {text(SECOND_EDITION_SUFFIX)})"
    books = derive(
        copy_from_donor(
            imputed,
            BOOK,
            second_edition_key,
            "titulo IS NULL",
            ["titulo", "autor", "genero"],
        ),
        title=ATTRIBUTES["title"],
        author=f"coalesce({ATTRIBUTES['author']}, {text(UNKNOWN_AUTHOR)})",
        publisher=ATTRIBUTES["publisher"],
        genre=ATTRIBUTES["genre_label"],
    )
    books = select_columns(
        books, [BOOK, *(name for name in BOOK_COLUMNS if name in columns)]
    )
    return recode(books, "genre", genre_recodes) if "genre" in columns else books


def clean_readers(
    readers: DataFrame, columns: Sequence[str] = READER_COLUMNS
) -> DataFrame:
    """Select the requested reader ``columns`` (gender, birth year), imputing unknown birth years with the median."""
    cleaned = select_columns(
        readers,
        [READER],
        gender="genero",
        birth_year=f"nullif(nacimiento, {UNKNOWN_BIRTH_YEAR})",
    )
    cleaned = cleaned.drop(*set(READER_COLUMNS).difference(columns))
    return (
        fit_medians(cleaned, ["birth_year"]).transform(cleaned)
        if "birth_year" in columns
        else cleaned
    )


def enrich_opinions(
    spark: SparkSession,
    input_dir: str,
    opinions: DataFrame,
    columns: Sequence[str] = READER_COLUMNS + BOOK_COLUMNS,
) -> DataFrame:
    """Filter opinions to test-set readers and join the requested reader and book ``columns`` (null if unmatched)."""
    raw_readers, catalogue, recodes = (
        read_table(spark, input_dir, name)
        for name in ("readers", "books", "genre_recodes")
    )
    steps = [
        lambda: clean_readers(raw_readers, columns),
        lambda: clean_books(catalogue, recodes, columns),
    ]
    readers, books = run_in_parallel(spark, steps)
    test_readers = load_test_readers(spark, input_dir)
    test_readers = (
        test_readers.join(readers, READER, "left")
        if readers.columns[1:]
        else test_readers
    )
    # Computing the input opinions may require shuffles, so detect skewed join keys in their source tables instead.
    raw = load_all_opinions(spark, input_dir)
    joined = join_lookup(
        join_lookup(opinions, test_readers, [READER], "inner", skewed_like=raw),
        books,
        [BOOK],
        skewed_like=raw,
    )
    return select_columns(
        joined, [*opinions.columns, *readers.columns[1:], *books.columns[1:]]
    )
