"""Readers for corpus metadata: the catalog, metadata CSVs and key lists."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from duologue.common.workspace import qualify_path
from duologue.functions.cells import blanks_to_null
from duologue.sources.csv_files import scan_csv
from duologue.sources.key_lists import read_key_lists
from duologue.sources.tables import CATALOG_SCHEMA, SCHEMAS, read_table
from duologue.sources.text_files import resolve_stored_location


class Metadata(NamedTuple):
    """The four metadata tables of a corpus."""

    filelist: DataFrame
    relationships: DataFrame
    prompts: DataFrame
    participants: DataFrame


# Maps each table to its file name in a published corpus and its required join columns.
METADATA_FILES = {
    "filelist": ("filelist.csv", ("file_id", "label")),
    "relationships": ("relationships.csv", ("vendor_id", "session_id")),
    "prompts": ("interactions.csv", ("prompt_hash",)),
    "participants": ("participants.csv", ("vendor_id", "participant_id")),
}


def read_text_csv(
    spark: SparkSession, location: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file or a directory of part files with all columns as untrimmed strings."""
    return scan_csv(spark, location, required).table()


def read_metadata_csv(
    spark: SparkSession, folder: str, typed_catalog: bool = False
) -> Metadata:
    """Read the four metadata CSV files, keeping every column present as a string.

    If ``typed_catalog`` is set, the catalog is read with ``read_catalog_csv``, which is required
    to build catalog entries. Falls back to a compressed file, such as ``filelist.csv.gz``, if the
    uncompressed one does not exist.
    """
    folder = qualify_path(spark, folder)

    @inheritable_thread_target(spark)
    def read_csv_table(table: str) -> DataFrame:
        file_name, required = METADATA_FILES[table]
        location = resolve_stored_location(f"{folder}/{file_name}")
        if typed_catalog and table == "filelist":
            return read_catalog_csv(spark, location)
        return read_text_csv(spark, location, required)

    # Read concurrently: finding record boundaries triggers a Spark job per file, and the job for
    # a small file would leave most cores idle.
    with ThreadPoolExecutor(len(METADATA_FILES)) as pool:
        futures = [
            pool.submit(copy_context().run, read_csv_table, table)
            for table in Metadata._fields
        ]
        return Metadata(*(future.result() for future in futures))


def read_metadata_tables(spark: SparkSession, data_dir: str) -> Metadata:
    """Read the four metadata tables from a corpus directory of Parquet tables."""
    return Metadata(*(read_table(spark, data_dir, name) for name in Metadata._fields))


def read_catalog_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read the catalog and cast it to its schema; blank or unparseable values become null.

    ``line_no`` is the 1-based record position, unless the file already has a column of that name.
    """
    schema = StructType.fromDDL(CATALOG_SCHEMA)
    scan = scan_csv(spark, location, schema.names)
    has_line_no = "line_no" in map(str.lower, scan.column_names)
    df = scan.table() if has_line_no else scan.table(expr("record_pos + 1 AS line_no"))
    column_types = {"line_no": "bigint"} | {
        field.name: field.dataType for field in schema
    }
    return blanks_to_null(df).withColumns(
        {
            name: col(name).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def read_requests(
    spark: SparkSession, location: str, kind: str, **fields: object
) -> DataFrame:
    """Build one request per key list under ``location``; ``fields`` populate the other columns.

    A long list spans multiple rows that share a ``request_id``; ``first_key_pos`` gives their order.
    """
    pages = read_key_lists(spark, location).withColumn(
        "request_id", xxhash64("list_file")
    )
    return _to_requests(pages, "first_key_pos", kind=kind, **fields)


def make_request(spark: SparkSession, kind: str, **fields: object) -> DataFrame:
    """Build a single-request DataFrame, e.g. ``make_request(spark, "batch", batch_list=[0])``."""
    return _to_requests(
        spark.range(1, numPartitions=1).toDF("request_id"), kind=kind, **fields
    )


def _to_requests(df: DataFrame, *kept: str, **fields: object) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS["fetch_requests"])
    if unknown := sorted(fields.keys() - set(schema.names)):
        raise TypeError(f"A request has no field {', '.join(unknown)}")
    columns = []
    for field in schema:
        default_value = lit(fields.get(field.name)).cast(field.dataType)
        value = (
            coalesce(field.name, default_value)
            if field.name in df.columns
            else default_value
        )
        columns.append(value.alias(field.name))
    return df.select(*columns, *kept)
