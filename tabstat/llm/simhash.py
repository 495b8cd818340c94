"""SimHash fingerprints (Charikar 2002), using only built-in DataFrame functions.

For each of 64 bits, a term adds its weight if its hash has that bit set and subtracts it otherwise. The fingerprint
sets the bits with a positive total, so texts that share most of their term weight differ in few bits.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstat.functions.expressions import quote
from tabstat.llm.tables import text_or_empty

BITS = 64

# Cap term frequency so that common words don't dominate the fingerprint of every long text.
SATURATION = 3

# Words are weighted by length because longer words are rarer. That stops holding beyond this length.
MAX_WORD_WEIGHT = 12


def word_length(word: Column) -> Column:
    """Return the capped word length. This default weight needs no corpus, so fingerprints compare across corpora."""
    return F.least(F.length(word), F.lit(MAX_WORD_WEIGHT))


def simhash(
    df: DataFrame,
    keys: Sequence[str],
    terms: Column,
    weight: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute one SimHash ``fingerprint`` per distinct value of ``keys`` from the string array ``terms``.

    Terms are hashed with XXH64 and seed 42. ``weight`` maps a term to a non-negative integer (1 by default). The total
    weight per key is limited to 2**31. Tied bits are 0, so a key without terms has the fingerprint 0.
    """
    aliases = [f"key{i}" for i in range(len(keys))]
    exploded = df.select(
        *(F.col(quote(key)).alias(alias) for key, alias in zip(keys, aliases)),
        F.explode_outer(terms),
    )
    term = F.col("col")
    term_weight = (
        F.when(term.isNull(), 0).otherwise(weight(term) if weight else 1).cast("bigint")
    )
    hashed = exploded.select(
        *aliases, F.xxhash64(term).alias("hash"), term_weight.alias("votes")
    )

    # Each sum packs the counters of two bits, 32 positions apart, which halves both the work and the shuffle size.
    lanes = ", ".join(
        f"sum((shiftrightunsigned(hash, {bit}) & {2**32 + 1}) * votes)"
        for bit in range(32)
    )
    sums = hashed.groupBy(*aliases).agg(
        F.expr(f"array({lanes})").alias("lanes"), F.sum("votes").alias("votes")
    )
    majority_bits = f"IF(2 * (lane & {2**32 - 1}) > votes, 1, 0) + IF(2 * shiftright(lane, 32) > votes, {2**32}, 0)"
    fingerprint = F.expr(
        f"aggregate(reverse(lanes), 0L, (bits, lane) -> shiftleft(bits, 1) | ({majority_bits}))"
    )
    return sums.select(
        *(F.col(alias).alias(key) for key, alias in zip(keys, aliases)),
        fingerprint.alias("fingerprint"),
    )


def fingerprint_texts(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    weight: Callable[[Column], Column] = word_length,
) -> DataFrame:
    """Compute the ``fingerprint`` of the full ``text`` for each distinct value of ``keys``, which may be null.

    Terms are the lower-cased words. Each contributes its ``weight`` once per occurrence, up to ``SATURATION`` times.
    A text without words has the fingerprint 0. Rows with equal keys are aggregated together, so duplicating a key's
    rows doesn't change its fingerprint.
    """
    aliases = [f"key{i}" for i in range(len(keys))]
    words = F.sort_array(
        F.regexp_extract_all(
            F.lower(text_or_empty()), F.lit(r"[\p{IsAlphabetic}\d]+"), 0
        )
    )
    tokenized = docs.select(*map(quote, keys), words).toDF(*aliases, "words")
    terms = F.expr(
        f"filter(words, (word, i) -> i < {SATURATION} OR word != words[i - {SATURATION}])"
    )
    return simhash(tokenized, aliases, terms, weight).toDF(*keys, "fingerprint")


def hamming_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    left, right = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (left, right)
    )
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def as_hex(fingerprint: str | Column) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")
