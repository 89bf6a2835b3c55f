"""A Parquet table that supports upserts, with one current row per key."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from duologue.common.ordering import top_n_per_group
from duologue.common.staging import write_file_atomic
from duologue.common.workspace import qualify_path
from duologue.sources.transport import ObjectMissing, read_body

_POINTER_FILE = "_current.json"


class KeyedTable:
    """A merge-on-read table made up of a base snapshot and subsequent upsert layers.

    Each layer is a Parquet directory listed in a pointer file. An upsert writes only its own rows,
    and the layers are compacted into a new snapshot every ``max_layers`` upserts. The pointer is
    updated last, so an interrupted write leaves the previous version readable. Superseded
    directories are retained for active readers. Assumes non-null keys and a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        max_layers: int = 16,
    ):
        self._spark = spark
        self._location = qualify_path(spark, location)
        self._partition_by = list(partition_by)
        self._max_layers = max_layers
        self.keys = list(keys)

    def read(self, empty_schema: str | StructType | None = None) -> DataFrame:
        """Return the latest row for each key.

        If the table does not exist, return an empty DataFrame with ``empty_schema``, or raise
        ``FileNotFoundError`` if no schema is given.
        """
        pointer = self._pointer()
        if pointer is None:
            if empty_schema is None:
                raise FileNotFoundError(f"There is no table at {self._location}")
            return self._spark.createDataFrame([], empty_schema).limit(0)
        schema = StructType.fromJson(pointer["schema"])
        snapshot, *upserts = (
            self._read_layer(name, schema) for name in pointer["layers"]
        )
        if not upserts:
            return snapshot
        all_upserts = reduce(
            DataFrame.union,
            (df.withColumn("_layer", lit(n)) for n, df in enumerate(upserts)),
        )
        latest = top_n_per_group(all_upserts, self.keys, [desc("_layer")]).drop(
            "_layer"
        )
        return latest.unionByName(snapshot.join(all_upserts, self.keys, "left_anti"))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._commit(df, [])

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the written rows."""
        pointer = self._pointer()
        layers = pointer["layers"] if pointer else []
        written_rows = self._commit(df, layers)
        if len(layers) >= self._max_layers:
            self.replace(self.read())
        return written_rows

    def _commit(self, df: DataFrame, existing_layers: list[str]) -> DataFrame:
        name = f"layer-{uuid.uuid4().hex}"
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        df.write.parquet(f"{self._location}/{name}", partitionBy=self._partition_by)
        pointer = {"schema": df.schema.jsonValue(), "layers": [*existing_layers, name]}
        write_file_atomic(
            f"{self._location}/{_POINTER_FILE}", json.dumps(pointer).encode()
        )
        return self._read_layer(name, df.schema)

    def _read_layer(self, name: str, schema: StructType) -> DataFrame:
        df = self._spark.read.schema(schema).parquet(f"{self._location}/{name}")
        return df.to(schema.toNullable())

    def _pointer(self) -> dict | None:
        try:
            return json.loads(read_body(f"{self._location}/{_POINTER_FILE}"))
        except ObjectMissing:
            return None
