"""Output directory management for a job's tables and files."""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import run_in_parallel
from tabstat.scratch import get_checkpoint_dir

logger = logging.getLogger(__name__)


class OutputStore:
    """Named outputs under ``folder`` (default: a new path in the checkpoint directory). Reruns overwrite them."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder or f"{get_checkpoint_dir(spark)}/tabstat-output-{uuid.uuid4().hex}"
        )
        logger.info("Writing results to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the output path for ``name``."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def tables(self, **dfs: DataFrame) -> dict[str, DataFrame]:
        """Write several independent tables in parallel."""
        written_dfs = run_in_parallel(
            self.spark, [partial(self.table, name, df) for name, df in dfs.items()]
        )
        return dict(zip(dfs, written_dfs))
