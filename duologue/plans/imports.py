"""Import arbitrary metadata CSV files into Parquet tables, preserving cell values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from duologue.common.staging import validate_relative_path
from duologue.functions.cells import blanks_to_null, exactly
from duologue.sinks.keyed_table import KeyedTable
from duologue.sources.csv_files import deduplicate_column_names, scan_csv

POSITION_COLUMN = "record_pos"


def import_csv_files(
    spark: SparkSession, sources: Mapping[str, str], output_dir: str
) -> dict[str, DataFrame]:
    """Write each file to the table ``<output_dir>/<source>`` and return the stored tables.

    Each table has the file's columns as strings, with blank cells as null, followed by
    ``record_pos``, the zero-based record index. If the file already uses that name, the index column
    is suffixed like any duplicate name. All files are validated before any table is overwritten.
    """
    for source in sources:
        validate_relative_path(source)
    scans = {source: scan_csv(spark, path) for source, path in sources.items()}
    tables = {}
    for source, scan in scans.items():
        position_column = deduplicate_column_names(
            [*scan.column_names, POSITION_COLUMN]
        )[-1]
        df = blanks_to_null(scan.table(col("record_pos").alias(position_column)))
        tables[source] = KeyedTable(
            spark, f"{output_dir}/{source}", [position_column]
        ).replace(df)
    return tables


def read_imported(spark: SparkSession, output_dir: str, source: str) -> DataFrame:
    """Read a table written by ``import_csv_files``."""
    return KeyedTable(spark, f"{output_dir}/{source}", [POSITION_COLUMN]).read()


def list_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union imported tables of any schema as ``source``, ``record_pos``, ``column_names``, ``cells``."""

    def to_common_schema(source: str, table: DataFrame) -> DataFrame:
        *data_columns, position_column = table.columns
        return table.select(
            lit(source).alias("source"),
            exactly(position_column).alias(POSITION_COLUMN),
            lit(data_columns).alias("column_names"),
            array(*map(exactly, data_columns)).alias("cells"),
        )

    return reduce(DataFrame.union, map(to_common_schema, tables, tables.values()))
