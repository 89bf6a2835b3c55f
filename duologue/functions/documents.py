"""Strict JSON parsing in the JVM. Spark's default parser is too lenient to detect corrupt files."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    from_json,
    is_valid_utf8,
    isnull,
    json_array_length,
    lit,
    octet_length,
    schema_of_variant,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from duologue.codecs import DecodeError
from duologue.codecs.documents import decode_json
from duologue.common.workspace import ship_package
from duologue.functions.cells import as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The JVM parser rejects over 1,000 nesting levels or digits, and drops 20-million-character strings.
_SAFE_PARSE_BYTES = 1000
_NO_TRUNCATION_BYTES = 8 << 20

# Patterns matching the ``schema_of_variant`` prefixes that each SQL type accepts.
_VARIANT_TYPES = {
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "string": "^STRING",
    "boolean": "^BOOLEAN",
}


def parse_json(text: Column | str, schema: str) -> Column:
    """Call ``from_json`` with its non-standard syntax extensions disabled."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json(text: Column | str) -> Column:
    """Check whether ``text`` is valid UTF-8 and exactly one JSON value. Never returns null.

    The parser ignores trailing content after the first value, so the text is parsed both as an
    object member and as the only element of an array. Only a single complete value passes both.
    """
    as_member = concat(lit('{"value":'), text, lit('\n,"whole":true}'))
    as_element = concat(lit("["), text, lit("\n]"))
    is_complete = parse_json(as_member, "whole boolean")["whole"]
    return (
        is_valid_utf8(text) & is_complete & (json_array_length(as_element) == 1)
    ).eqNullSafe(True)


def is_json_object(text: Column | str) -> Column:
    """Check whether ``text`` is valid UTF-8 and exactly one JSON object. Never returns null."""
    return is_json(text) & as_column(text).rlike(r"^[ \t\r\n]*\{")


def strict_variant_cast(variant: Column, sql_type: str) -> Column:
    """Extract a JSON number, string or boolean, returning null rather than coercing other types."""
    type_matches = schema_of_variant(variant).rlike(_VARIANT_TYPES[sql_type])
    return when(type_matches, try_variant_get(variant, "$", sql_type))


def parse_json_objects(
    df: DataFrame,
    json_col: str,
    output_col: str,
    value: Column,
    fallback: Callable[[dict], object],
) -> DataFrame:
    """Set ``output_col`` to ``value`` where ``json_col`` is exactly one JSON object, else null.

    The few documents that may exceed the JVM parser's limits are reparsed in Python, where
    ``fallback`` computes the same value from the object. All other documents stay in the JVM.
    """
    ship_package(df.sparkSession)
    df = df.withColumn(output_col, when(is_json_object(json_col), value))
    data_type = df.schema.toNullable()[output_col].dataType
    arrow_type = to_arrow_type(data_type)

    def parse(content: bytes | None) -> object:
        try:
            parsed = None if content is None else decode_json(content).value
        except DecodeError:
            return None
        return fallback(parsed) if isinstance(parsed, dict) else None

    @arrow_udf(data_type)
    def parse_in_python(documents: pa.Array) -> pa.Array:
        if documents.null_count == len(documents):
            return pa.nulls(len(documents), arrow_type)
        return pa.array(map(parse, documents.to_pylist()), arrow_type)

    max_safe_bytes = when(isnull(output_col), _SAFE_PARSE_BYTES).otherwise(
        _NO_TRUNCATION_BYTES
    )
    needs_fallback = octet_length(json_col) > max_safe_bytes
    reparsed = parse_in_python(when(needs_fallback, col(json_col).cast("binary")))
    return df.withColumn(
        output_col, when(needs_fallback, reparsed).otherwise(col(output_col))
    )
