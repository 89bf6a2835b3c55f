"""Tests for ID parsing, keys, cell formatting, the object registry and strict JSON validation."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from duologue.functions import cells, documents, keys, registry
from duologue.functions.floats import downcast_double_arrays
from tests.support import plain
from tests.support.compare import collect_sorted_tuples


def _ids(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "file_id string")


def test_id_is_parsed_into_string_fields_and_keys(spark):
    row = keys.with_id_fields(_ids(spark, "V00_S0809_I00000582_P0947A (2)")).first()
    assert row[1:5] == ("00", "0809", "00000582", "0947A")
    assert row[5:] == ("V00_S0809", "V00_S0809_I00000582", "V00_P0947A")


def test_digits_only_drops_participant_suffix(spark):
    parsed_df = keys.with_id_fields(_ids(spark, "V00_S1_I2_P0947A"), digits_only=True)
    assert parsed_df.first().person_key == "V00_P0947"


def test_invalid_id_returns_nulls_or_raises_in_strict_mode(spark):
    invalid_df = _ids(
        spark, "", "words", "S1_I2_P3", "V0_S1_P3", "V0_S1_I2", "V_S_I_P", None
    )
    assert {tuple(row[1:]) for row in keys.with_id_fields(invalid_df).collect()} == {
        (None,) * 7
    }
    with pytest.raises(SparkRuntimeException, match="Invalid id"):
        keys.with_id_fields(invalid_df, strict=True).collect()


def test_parse_and_compose_key_round_trip(spark):
    parsed_df = keys.with_id_fields(
        _ids(spark, "V1_S02_I003_P4_b", "V000_S12345_I0_P0042A")
    )
    assert parsed_df.filter(keys.compose_key("file") == col("file_id")).count() == 2
    null_participant_df = parsed_df.withColumn(
        "participant_id", lit(None).cast("string")
    )
    assert null_participant_df.select(keys.compose_key("file")).first()[0] is None
    with pytest.raises(SparkRuntimeException, match="lacks a field"):
        null_participant_df.select(keys.compose_key("file", strict=True)).collect()


def test_format_percent_rounds_half_to_even(spark):
    expected = {
        (0, 0): None,
        (0, 7): "0.00%",
        (1, 32): "3.12%",
        (1, 20_000): "0.00%",
        (2, 3): "66.67%",
        (3, 32): "9.38%",
        (3, 20_000): "0.02%",
        (9, 9): "100.00%",
    }
    counts_df = spark.createDataFrame(list(expected), "part bigint, whole bigint")
    rows = counts_df.withColumn("text", cells.format_percent("part", "whole")).collect()
    assert {(row.part, row.whole): row.text for row in rows} == expected


def test_zero_pad_does_not_truncate(spark):
    padded_df = _ids(spark, "7", "12345").select(
        cells.zero_pad("file_id", 4).alias("text")
    )
    assert collect_sorted_tuples(padded_df, "text") == [("0007",), ("12345",)]


@pytest.mark.parametrize(
    ("include_video", "groups", "objects"),
    [
        (True, None, 50),
        (False, None, 49),
        (False, ["metadata"], 3),
        (False, [], 1),
        (True, ["features", "smplh"], 43),
    ],
)
def test_selection_mask_has_expected_object_count(include_video, groups, objects):
    assert registry.build_selection_mask(include_video, groups).bit_count() == objects


def test_only_double_arrays_are_downcast(spark):
    struct_expr = (
        "struct(0.1D AS at, array(1L) AS ids, map('a', array(array(0.1D))) AS tensors)"
    )
    result = downcast_double_arrays(
        spark.sql(f"SELECT {struct_expr} AS sample, array(0.1D) AS other"), "sample"
    )
    assert result.dtypes == [
        (
            "sample",
            "struct<at:double,ids:array<bigint>,tensors:map<string,array<array<float>>>>",
        ),
        ("other", "array<double>"),
    ]


def test_unknown_feature_group_is_rejected():
    with pytest.raises(ValueError, match="Unknown feature group 'pose'"):
        registry.build_selection_mask(feature_groups=["pose"])


def test_strict_json_validation_matches_python_on_malformed_input(spark):
    # These fuzz inputs are intentionally corrupted.
    tokens = ["{", "}", "[", "]", ",", ":", '"', '"a"', "1", " ", '"whole":true']
    texts = {
        "".join(parts)
        for n in range(5)
        for parts in itertools.product(tokens, repeat=n)
    }
    rng = random.Random(0)
    valid_json = '{"a": [1.5e3, -0, true, null, {"b": "\\u00e9\\n"}], "a": {}}'
    fragments = [*tokens, *"\\'\t\n\f\0+.e0é", "NaN", "Infinity", "/**/", "\ufeff", ""]
    for _ in range(5000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.add(
            valid_json[:pos]
            + rng.choice(fragments)
            + valid_json[pos + rng.randrange(3) :]
        )
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    result = df.select(
        "text", documents.is_json("text"), documents.is_json_object("text")
    )
    for text, is_json, is_object in result.collect():
        assert is_json == bool(plain.read_json(text.encode())), text
        assert is_object == (plain.read_object(text.encode()) is not None), text
