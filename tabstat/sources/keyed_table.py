"""Upserts into a merge-on-read Parquet table, with cost proportional to the size of the changes.

The table consists of layers, and each key resolves to its rows in the latest layer containing it. A merge appends a
layer with only the changed keys. When there are too many layers, the latest layers of similar size are compacted into
one, so each row is rewritten only a logarithmic number of times.

Each layer is range-partitioned by key into files with a bounded row count, and the manifest records their ranges. A
merge skips files whose range contains none of its keys: a single key reads about one file per layer at any table size.

Parquet has no transactions, so a layer is written to an unused slot and committed by listing it in a manifest. The two
latest manifests are retained, so a run can be safely interrupted at any point. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tabstat.frames import aggregate, derive, create_local_dataframe, select_columns
from tabstat.functions.expressions import quote
from tabstat.operators.joins import join_lookup
from tabstat.scratch import materialize, release
from tabstat.sources.files import read_text_file, write_note

MAX_LAYERS = 8
ROWS_PER_FILE = 250_000


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table in ``folder`` with the given ``schema``, clustered by the non-null column ``key``."""

    spark: SparkSession
    folder: str
    schema: str
    key: str
    max_layers: int = MAX_LAYERS
    file_rows: int = ROWS_PER_FILE

    def exists(self) -> bool:
        """Return whether the table has at least one committed layer."""
        return bool(self._manifest()["layers"])

    def create(self, df: DataFrame) -> None:
        """Create or replace the table with the rows of ``df``."""
        self._add_layer(self._manifest(), 0, df)

    def read(self) -> DataFrame:
        """Return the current snapshot, which is valid until the next merge."""
        return self._resolve(self._manifest()["layers"])

    def layer_sizes(self) -> list[int]:
        """Return the row count of each layer, oldest first."""
        return [
            sum(file["rows"] for file in layer["files"])
            for layer in self._manifest()["layers"]
        ]

    def merge(
        self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Upsert the keys in ``changes``, replacing their rows with ``combine(existing_rows, changes)``.

        ``combine`` may update and insert rows but not delete them. It must be idempotent, because an
        interrupted merge is retried.
        """
        manifest = self._manifest()
        changes_df = materialize(changes.select("*"))
        keys_df = materialize(select_columns(changes_df, [self.key]).distinct())
        if not keys_df.isEmpty():
            existing_df = self._resolve(
                self._touched(manifest["layers"], keys_df), keys_df
            )
            self._add_layer(
                manifest, len(manifest["layers"]), combine(existing_df, changes_df)
            )
            self._fold_if_high()
        release(changes_df, keys_df)

    def _fold_if_high(self) -> None:
        manifest = self._manifest()
        sizes = self.layer_sizes()
        if len(sizes) > self.max_layers:
            num_retained = len(sizes) - 2
            while num_retained and sizes[num_retained - 1] <= 2 * sum(
                sizes[num_retained:]
            ):
                num_retained -= 1
            self._add_layer(
                manifest, num_retained, self._resolve(manifest["layers"][num_retained:])
            )

    def _touched(self, layers: Sequence[dict], keys_df: DataFrame) -> list[dict]:
        """Prune each layer to files whose range contains a given key, without collecting the keys to the driver."""
        boundaries = np.unique(
            [
                file[bound]
                for layer in layers
                for file in layer["files"]
                for bound in ("low", "high")
            ]
        )

        def get_bucket(sort_keys: np.ndarray | int) -> np.ndarray:
            """Map sort keys to buckets, with one bucket per boundary and one per interval between boundaries."""
            return np.searchsorted(boundaries, sort_keys, "left") + np.searchsorted(
                boundaries, sort_keys, "right"
            )

        @F.arrow_udf("bigint")
        def bucket_udf(sort_keys: pa.Array) -> pa.Array:
            return pa.array(get_bucket(sort_keys.to_numpy()))

        key_buckets = np.sort(
            keys_df.dropna()
            .select(bucket_udf(F.expr(self._place)))
            .distinct()
            .toArrow()[0]
            .to_numpy()
        )

        def may_contain_keys(file: dict) -> bool:
            return np.searchsorted(
                key_buckets, get_bucket(file["low"])
            ) < np.searchsorted(key_buckets, get_bucket(file["high"]), "right")

        return [
            layer | {"files": list(filter(may_contain_keys, layer["files"]))}
            for layer in layers
        ]

    def _resolve(
        self, layers: Sequence[dict], keys_df: DataFrame | None = None
    ) -> DataFrame:
        layer_dfs = [
            derive(self._scan(layer), _age=str(layer_index))
            for layer_index, layer in enumerate(layers)
        ]
        df = reduce(DataFrame.union, layer_dfs)
        if keys_df is not None:
            df = join_lookup(df, keys_df, [self.key], "left_semi", skewed_like=keys_df)
        if len(layers) > 1:
            latest_layer_df = aggregate(
                df.filter("_age > 0"), [self.key], _newest="max(_age)"
            )
            df = df.join(latest_layer_df, self.key, "left").filter(
                "_age = coalesce(_newest, 0)"
            )
        return select_columns(df, layer_dfs[0].drop("_age").columns)

    def _add_layer(self, manifest: dict, num_retained: int, df: DataFrame) -> None:
        """Write ``df`` as a new layer and commit it, replacing all but the oldest ``num_retained`` layers."""
        slot = next(
            slot
            for slot in count()
            if all(layer["slot"] != slot for layer in manifest["layers"])
        )
        path = f"{self.folder}/layer-{slot}"
        sort_key = F.expr(self._place)
        writer = df.repartitionByRange(sort_key).sortWithinPartitions(sort_key).write
        writer.mode("overwrite").option("maxRecordsPerFile", self.file_rows).parquet(
            path
        )
        written_df = derive(
            self.spark.read.schema(self.schema).parquet(path),
            _file="_metadata.file_name",
        )
        file_stats = aggregate(
            written_df,
            ["_file"],
            rows="count(*)",
            low=f"min({self._place})",
            high=f"max({self._place})",
        )
        file_stats = file_stats.withColumnRenamed("_file", "name").toArrow().to_pylist()
        layers = [
            *manifest["layers"][:num_retained],
            {"slot": slot, "files": file_stats},
        ]
        new_manifest = manifest | {"version": manifest["version"] + 1, "layers": layers}
        write_note(
            self.spark,
            f"{self.folder}/manifest-{new_manifest['version'] % 2}",
            json.dumps(new_manifest),
        )

    def _manifest(self) -> dict:
        manifests = [{"version": 0, "layers": []}]
        for slot in range(2):
            with suppress(json.JSONDecodeError):
                manifests.append(
                    json.loads(
                        read_text_file(self.spark, f"{self.folder}/manifest-{slot}")
                        or ""
                    )
                )
        return max(manifests, key=lambda manifest: manifest["version"])

    @property
    def _place(self) -> str:
        """The SQL sort key. Integer keys keep their order so recent ids span few files; other keys are hashed."""
        is_integral = isinstance(
            StructType.fromDDL(self.schema)[self.key].dataType, IntegralType
        )
        return f"{'bigint' if is_integral else 'xxhash64'}({quote(self.key)})"

    def _scan(self, layer: dict) -> DataFrame:
        paths = [
            f"{self.folder}/layer-{layer['slot']}/{file['name']}"
            for file in layer["files"]
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
