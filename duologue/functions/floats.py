"""Downcast tensor columns from double to float to halve their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
)


def downcast_double_arrays(df: DataFrame, *columns: str) -> DataFrame:
    """Cast double arrays to float arrays in the given columns, at any nesting depth.

    Scalar doubles such as timestamps keep their precision, and all other types are unchanged.
    """
    casts = {
        name: col(name).cast(_downcast_type(df.schema[name].dataType))
        for name in columns
    }
    return df.withColumns(casts)


def _downcast_type(data_type: DataType) -> DataType:
    match data_type:
        case ArrayType(elementType=DoubleType()):
            return ArrayType(FloatType())
        case ArrayType():
            return ArrayType(_downcast_type(data_type.elementType))
        case MapType():
            return MapType(data_type.keyType, _downcast_type(data_type.valueType))
        case StructType():
            return StructType(
                [StructField(f.name, _downcast_type(f.dataType)) for f in data_type]
            )
        case _:
            return data_type
