"""Shared streaming helpers for deduplication, writing output, and running with the available-now trigger."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tabstat.sources.files import exists


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key across all micro-batches.

    Spark would shuffle every duplicate to the one task holding the key's state, so tasks deduplicate locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch[key].unique(), batch[key]))
            for batch in batches
        )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def run_available_now(writer: DataStreamWriter, output_dir: str) -> None:
    """Process all data that has arrived since the checkpoint in ``output_dir``, then stop."""
    writer.option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def read_stream_output(stream_df: DataFrame, path: str) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if no micro-batch has created it yet."""
    spark = stream_df.sparkSession
    schema = stream_df.schema
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else spark.createDataFrame([], schema)
    )


def write_stream_summary(summary_df: DataFrame, output_dir: str) -> DataFrame:
    """Write a low-cardinality streaming aggregate in complete mode, overwriting it after each micro-batch."""
    path = f"{output_dir}/summary"

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(path)

    run_available_now(
        summary_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        output_dir,
    )
    return read_stream_output(summary_df, path)
