"""Detect and mask personal data (PII) using only column expressions, with no Python UDFs and no shuffle.

For each PII type, a regex finds candidate spans, a validator such as the Luhn or mod-97 check verifies them, and nearby
context words raise or lower their score. A match that fails validation is dropped, and its substrings are not
rescanned.

Runtime is roughly linear in the text length for any input. Patterns only start where a match is possible and use
possessive quantifiers, so a megabyte of digits causes neither backtracking nor a stack overflow.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstat.llm.tables import text_or_empty

MIN_SCORE = 0.5

# A context word within CONTEXT_CHARS code points on either side of a span adjusts its score by CONTEXT_WEIGHT.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.25

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}

_BLOCK_CHARS = 1024


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), func)[0]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit (ISO 7812)."""
    weighted = F.transform(
        F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        F.aggregate(
            weighted,
            F.lit(0),
            lambda acc, term: acc + term - 9 * (term > 9).cast("int"),
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check that an IBAN equals 1 mod 97 after moving its first four characters to the end and mapping A-Z to 10-35."""
    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _is_card(match: Column) -> Column:
    return F.when(
        F.length(_extract_digits(match)).between(14, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(match: Column) -> Column:
    num_groups = F.regexp_count(match, F.lit("[^:]+"))
    num_gaps = F.regexp_count(match, F.lit("::"))
    return match.rlike("[0-9]") & F.when(num_gaps == 0, num_groups == 8).otherwise(
        (num_gaps == 1) & (num_groups < 8)
    )


def _is_date(match: Column) -> Column:
    normalized = F.translate(match, "./", "--")
    candidates = (
        F.regexp_replace(normalized, "(.*)-(.*)-(.*)", fmt)
        for fmt in ("$1-$2-$3", "$3-$2-$1", "$3-$1-$2")
    )
    return F.coalesce(
        *(candidate.try_cast("date") for candidate in candidates)
    ).isNotNull()


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one ``kind`` of PII. ``pattern`` is a Java regex that must not match the empty string.

    A match validated by ``confirms`` gets the base ``score``, which is raised near a ``supporting`` word and lowered
    near an ``opposing`` one. Both are regex alternations, matched case-insensitively as whole words. ``clue`` is a
    substring of every match, used as a prefilter to skip texts that cannot match.
    """

    kind: str
    pattern: str
    score: float
    supporting: str
    opposing: str = "example|sample|dummy"
    confirms: Callable[[Column], Column] = F.isnotnull
    clue: str = ""


_PHONE_WORDS = "phone|telephone|tel|mobile|cell|fax|call|telefon|handy|teléfono|móvil|téléphone|tél|portable"
_ADDRESS_WORDS = "ip|ipv4|ipv6|address|adresse|dirección|host|client|login"
_SERIAL_WORDS = "order|invoice|serial|tracking|isbn|sku|bestellung|rechnung|pedido|factura|commande|facture"

# High-confidence recognizers that reach ``MIN_SCORE`` regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.75,
        "email|mail|mailto|contact|kontakt|correo|contacto|courriel",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        _ADDRESS_WORDS,
        "version|release|section",
        _is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        0.75,
        "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|tarjeta|carte",
        _SERIAL_WORDS,
        _is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_WORDS,
        confirms=lambda match: F.length(_extract_digits(match)).between(10, 15),
        clue="+",
    ),
)

_IBAN_SHAPES = "|".join(
    f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)

# Recognizers with a base score below ``MIN_SCORE`` are prone to false positives and need a supporting word nearby.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{_IBAN_SHAPES})(?!\w)",
        0.75,
        "iban|account|bank|konto|cuenta|banco|compte|banque",
        confirms=passes_mod_97,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!:?\w)",
        0.5,
        _ADDRESS_WORDS,
        confirms=_is_ipv6,
        clue=":",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?\w)",
        0.375,
        "ssn|social security|taxpayer",
        _SERIAL_WORDS,
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
        "-",
    ),
    Recognizer(
        "national_phone",
        r"(?=[(0-9])(?<![\w+(])(?<![0-9)][ ./-]?)(?:\([0-9]{2,5}\)|[0-9])(?:[ ./-]?[0-9]){6,}+(?!\w)",
        0.25,
        _PHONE_WORDS,
        _SERIAL_WORDS,
        lambda match: F.length(_extract_digits(match)).between(9, 12),
    ),
    Recognizer(
        "birth_date",
        r"(?=[0-9])(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4})(?![./-]?\w)",
        0.25,
        "born|birth|birthday|dob|geboren|geburtsdatum|nacido|nacida|nacimiento|né|née|naissance",
        confirms=_is_date,
    ),
)


def with_personal_data(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, ``end`` and ``score`` of each match scoring at least ``min_score``.

    Offsets are 0-based code point indices with exclusive ends. Spans are sorted by start, then by recognizer order.
    Spans of the same kind never overlap, but spans of different kinds may. A null or empty text has no spans. Rows are
    processed independently and without truncation, so duplicate rows get identical spans and empty input gives empty
    output.
    """
    candidates = F.concat(
        *(
            _find_spans(text_or_empty(), recognizer, i)
            for i, recognizer in enumerate(recognizers)
        )
    )
    spans = F.sort_array(F.filter(candidates, lambda span: span.score >= min_score))
    fields = ("kind", "start", "end", "score")
    return docs_df.withColumn(
        "spans",
        F.transform(spans, lambda span: F.struct(*(span[f].alias(f) for f in fields))),
    )


def mask_personal_data(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder such as '<EMAIL>', and add the original text's ``spans``.

    Overlapping spans are merged and labelled with the first span's kind. Nulls and texts without matches are unchanged.
    """
    masked_text = F.when(
        F.size("spans") > 0, _mask_spans(F.col("text"), F.col("spans"))
    ).otherwise(F.col("text"))
    return with_personal_data(docs_df, recognizers, min_score).withColumn(
        "text", masked_text
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of non-negative values with doubling strides, as appending one by one is quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
    )


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return validated matches as scored spans. The text is split into segments, with matches at the odd indices."""

    def split_text(matches: Column) -> Column:
        pairs = F.zip_with(
            F.split(text, recognizer.pattern),
            matches,
            lambda gap, match: F.array(gap, match),
        )
        return F.when(F.size(matches) > 0, F.array_compact(F.flatten(pairs))).otherwise(
            F.array(F.lit(""))
        )

    def build_spans(segments: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            sort_fields = (
                (end - F.length(segments[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
            )
            score = _evaluate_once(
                _get_context(segments, i),
                lambda context: _score_match(context, recognizer),
            )
            span = F.struct(
                *sort_fields, F.lit(recognizer.kind).alias("kind"), score.alias("score")
            )
            return F.when(i % 2 == 1, F.when(recognizer.confirms(segments[i]), span))

        ends = _prefix_scan(
            F.transform(segments, lambda segment: F.length(segment)), lambda a, b: a + b
        )
        return F.array_compact(F.transform(ends, build_span))

    matches = F.when(
        text.contains(recognizer.clue),
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
    )
    return _evaluate_once(_evaluate_once(matches, split_text), build_spans)


def _get_context(segments: Column, i: Column) -> Column:
    """Return the text around segment ``i``, with one extra character on each side to detect word boundaries."""
    margin = F.lit(CONTEXT_CHARS + 1)
    num_preceding = F.least(i, 2 * margin)
    before = F.concat(
        F.lit(" "),
        F.array_join(F.slice(segments, i - num_preceding + 1, num_preceding), ""),
    )
    after = F.concat(F.array_join(F.slice(segments, i + 2, 2 * margin), ""), F.lit(" "))
    return F.concat_ws("\n", F.right(before, margin), F.left(after, margin))


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    has_supporting, has_opposing = (
        context.rlike(rf"(?iu)\P{{L}}(?:{words})\P{{L}}").cast("int")
        for words in (recognizer.supporting, recognizer.opposing)
    )
    return recognizer.score + CONTEXT_WEIGHT * (has_supporting - has_opposing)


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(blocks: Column, running_max_ends: Column) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            label = F.format_string("<%s>", F.upper(span.kind))
            return F.when(
                span.start >= prev_end,
                F.concat(_substring_from_blocks(blocks, prev_end, span.start), label),
            )

        suffix = _substring_from_blocks(
            blocks, F.array_max(running_max_ends), F.length(text)
        )
        return F.concat(F.array_join(F.transform(spans, mask_span), ""), suffix)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    inputs = F.struct(
        blocks.alias("blocks"), _prefix_scan(spans["end"], F.greatest).alias("reached")
    )
    return _evaluate_once(
        inputs, lambda args: build_masked_text(args.blocks, args.reached)
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from fixed-size blocks, since Spark scans a string from the start to locate a code point."""
    first, last = ((offset / _BLOCK_CHARS).cast("int") for offset in (start, end))
    return F.array_join(F.slice(blocks, first + 1, last - first + 1), "").substr(
        start % _BLOCK_CHARS + 1, end - start
    )
