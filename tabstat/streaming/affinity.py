"""Streaming upserts of reader genre affinities from incoming opinions."""

from pyspark.sql import DataFrame

from tabstat.frames import aggregate, derive, create_local_dataframe, select_columns
from tabstat.operators.encoding import label_counts
from tabstat.operators.joins import join_lookup
from tabstat.operators.profiles import Measure
from tabstat.plans.preferences.inputs import BOOK, LABEL, READER
from tabstat.scratch import materialize
from tabstat.sources.keyed_table import KeyedTable
from tabstat.streaming.runner import run_available_now

# A null genre holds the reader's opinions with no known genre. ``batch`` is the last batch id applied to the row.
SCHEMA = f"""{READER} bigint, genre string, likes bigint, dislikes bigint, reader_total bigint, affinity double,
    batch bigint"""


def track_genre_affinity(
    opinions: DataFrame, genres: DataFrame, output_dir: str
) -> DataFrame:
    """Maintain likes, dislikes and affinity per reader and genre. ``genres`` must have one row per book.

    The output table is the only state. Each micro-batch is aggregated and merged into the affected readers' rows.
    """
    spark = opinions.sparkSession
    table = KeyedTable(spark, f"{output_dir}/affinities", SCHEMA, READER)
    if not table.exists():
        table.create(create_local_dataframe(spark, [], SCHEMA))
    genres = materialize(genres)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = label_counts(
            join_lookup(batch_df, genres, [BOOK]), [READER, "genre"], LABEL
        )
        table.merge(derive(counts, batch=f"{batch_id}L"), _add_counts)

    run_available_now(opinions.writeStream.foreachBatch(upsert_batch), output_dir)
    return table.read().filter("genre IS NOT NULL").drop("batch")


def _add_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a micro-batch's counts idempotently, skipping rows that already include them if the batch is replayed."""
    existing_df = select_columns(
        stored, [READER, "genre", "likes", "dislikes"], counted="batch"
    )
    already_applied = "max(counted) >= max(batch)"
    merged_df = aggregate(
        existing_df.unionByName(counts, allowMissingColumns=True),
        [READER, "genre"],
        positives=f"IF({already_applied}, sum(likes), sum(coalesce(likes, positives)))",
        negatives=f"IF({already_applied}, sum(dislikes), sum(coalesce(dislikes, negatives)))",
        batch="max(coalesce(counted, batch))",
    )
    # Each window partition has one row per genre, regardless of how many opinions the reader has.
    totals_df = derive(
        merged_df, activity=f"sum(positives + negatives) OVER (PARTITION BY {READER})"
    )
    return select_columns(
        totals_df,
        [READER, "genre"],
        likes="positives",
        dislikes="negatives",
        reader_total="activity",
        affinity=Measure.AFFINITY.value,
        batch="batch",
    )
