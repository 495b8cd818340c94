"""Jobs that run each operator on its full input table in ``input_dir`` with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.frames import derive, select_columns
from tabstat.llm.extraction import TRAINING_PAGES, fit_extractor
from tabstat.llm.language import fit_language_model
from tabstat.llm.layouts import generate_synthetic_pages
from tabstat.llm.near_duplicates import with_near_duplicate_groups
from tabstat.llm.nearest import build_index
from tabstat.llm.packing import split_into_chunks, pack_pieces
from tabstat.llm.periodic_runs import with_periodic_runs
from tabstat.llm.personal_data import (
    BASE_RECOGNIZERS,
    mask_personal_data,
    with_personal_data,
)
from tabstat.llm.pieces import PieceCodec
from tabstat.llm.prefix_trie import build_prefix_trie
from tabstat.llm.quality import fit_quality_model
from tabstat.llm.repeats import bytes_outside_spans, with_repeated_spans
from tabstat.llm.sharding import assign_shards
from tabstat.llm.simhash import as_hex
from tabstat.llm.tables import read_corpus_table, text_or_empty
from tabstat.llm.tokens import make_tokenizer_udf

PACKING_VOCABULARY = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
NUM_SHARDS = 8
MIN_QUALITY = 0.3

# One in every QUERY_STRIDE vectors is used as a query.
QUERY_STRIDE = 100

# (test fold, number of folds) for each classifier.
LANGUAGE_TEST_FOLD = (2, 4)
QUALITY_TEST_FOLD = (0, 5)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to the given fold. Rows with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_vocabulary_path(name: str, tokenizer_dir: str = "") -> str:
    """Return the path of a vocabulary file. ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, each with its token ``ids`` and their checksum."""
    path = get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    tokenize = make_tokenizer_udf(
        docs.sparkSession, path, END_OF_DOCUMENT, drops_whitespace=True
    )
    chunks = split_into_chunks(
        docs.select("doc_id", tokenize("text").alias("ids")), SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Pack document chunks into 4096-token training sequences and return the position of each chunk."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return pack_pieces(
        tokenize_and_chunk(docs, tokenizer_dir).drop("ids"),
        SEQUENCE_TOKENS,
        docs.count(),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extractor = fit_extractor(generate_synthetic_pages(spark, TRAINING_PAGES))
    extracted = extractor.transform(read_corpus_table(spark, input_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on a 75% split. The rest are flagged as held out."""
    docs = read_corpus_table(spark, input_dir, "documents").withColumn(
        "held_out", in_fold(*LANGUAGE_TEST_FOLD)
    )
    predictions = fit_language_model(docs.filter("NOT held_out")).transform(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_shards(
    spark: SparkSession, input_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot. Row counts differ by at most one, and identical texts are co-located.

    ``law`` names this balancing guarantee, 'rows'. Under it, adding a shard also moves some rows between existing
    shards, so ``grown_shard`` cannot be guaranteed and is null. ``size`` is the full text's UTF-8 byte length plus one,
    and ``text_crc32`` is the checksum of those bytes; null text is treated as empty.
    """
    text = text_or_empty()
    doc_metadata = read_corpus_table(spark, input_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(doc_metadata, "text_hash", shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the spans in each document that duplicate 100 or more earlier bytes, and hash the remaining text."""
    with_spans = with_repeated_spans(
        read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    return with_spans.selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        f"sha2({bytes_outside_spans()}, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on an 80% split. The rest are flagged as held out."""
    docs, labels = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(*QUALITY_TEST_FOLD)
    scored = fit_quality_model(docs, labels.filter(~held_out), "quality").transform(
        docs
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def piece_encodings(
    spark: SparkSession, input_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return each document's SentencePiece ids, a hash of the decoded text, and whether it matches the original."""
    codec = PieceCodec(spark, get_vocabulary_path(SENTENCEPIECE_MODEL, tokenizer_dir))
    encoded = read_corpus_table(spark, input_dir, "documents").withColumn(
        "ids", codec.encode("text")
    )
    return encoded.withColumn("decoded", codec.decode("ids")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
        "decoded = nvl(text, '') AS round_trip",
    )


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all vectors, of each vector whose id is divisible by 100."""
    vectors = read_corpus_table(spark, input_dir, "embeddings")
    index = build_index(vectors, "vec_id", "embedding")
    neighbours = index.search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), "vec_id", "embedding"
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming radius 3."""
    grouped = with_near_duplicate_groups(
        read_corpus_table(spark, input_dir, "documents")
    )
    return grouped.select(
        "doc_id", as_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def conversation_prefixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, its frequency, and the amount of duplicated text in its subtree."""
    return build_prefix_trie(
        read_corpus_table(spark, input_dir, "conversations")
    ).nodes()


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's personal data (PII) spans as 'kind:start:end', with their ``scores``.

    Email addresses, IPv4 addresses, card numbers and international phone numbers are also counted, and the list of
    their spans is hashed.
    """
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_personal_data(read_corpus_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("scores"),
    )


def masked_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the documents with each personal data span replaced by the name of its kind."""
    masked = mask_personal_data(read_corpus_table(spark, input_dir, "documents"))
    return derive(masked.drop("spans"), n_chars="bigint(length(text))")


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repetitive run, and hashes of its runs and collapsed text.

    The most repetitive run has the highest length-to-period ratio, with ties going to the first. Its columns are null
    if the document has no runs.
    """
    best_run_expr = "IF(run.length * best.period > best.length * run.period, run, best)"
    with_runs = derive(
        with_periodic_runs(docs.select("doc_id", "text")),
        top=f"aggregate(runs, get(runs, 0), (best, run) -> {best_run_expr})",
        lines=r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))",
        words=r"trim(regexp_replace(collapsed, '[ \\t-\\r]{2,}+|[\\t-\\r]', ' '))",
    )
    return select_columns(
        with_runs,
        ["doc_id"],
        n_runs="bigint(size(runs))",
        **{name: f"top.{name}" for name in ("start", "length", "period")},
        exponent_milli="1000 * top.length div top.period",
        runs_sha256="sha2(array_join(lines, ''), 256)",
        collapsed_sha256="sha2(words, 256)",
    )


def document_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find word sequences repeated four or more times in a row, and report each document's most repetitive run."""
    return summarize_periodic_runs(read_corpus_table(spark, input_dir, "documents"))
