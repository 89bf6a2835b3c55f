"""Parse, validate and build recording ids and their composite keys.

``V00_S0809_I00000582_P0947`` encodes vendor 00, session 0809, prompt 00000582 and participant 0947.
All fields are strings. Numbers are reused across vendors and prompts across sessions, so only a
full composite key (``V00_S0809``, ``V00_S0809_I00000582``, ``V00_P0947``) is a unique identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
)

from duologue.functions.cells import as_column

# The regex for each key type. Patterns match a prefix, so trailing characters are allowed.
KEY_PATTERNS = {
    "session": "V([0-9]+)_S([0-9]+)",
    "interaction": "V([0-9]+)_S([0-9]+)_I([0-9]+)",
    "file": "V([0-9]+)_S([0-9]+)_I([0-9]+)_P([A-Za-z0-9_]+)",
}
# File id pattern that ends the participant field at the first non-digit character.
DIGITS_ONLY_ID_PATTERN = KEY_PATTERNS["interaction"] + "_P([0-9]+)"

# The fields of an id in order, mapped to their prefix letters.
FIELD_PREFIXES = {
    "vendor_id": "V",
    "session_id": "S",
    "interaction_id": "I",
    "participant_id": "P",
}

KEY_FIELDS = {
    "session": ("vendor_id", "session_id"),
    "interaction": ("vendor_id", "session_id", "interaction_id"),
    "file": ("vendor_id", "session_id", "interaction_id", "participant_id"),
    "person": ("vendor_id", "participant_id"),
}
KEY_COLUMNS = {
    "session": "session_key",
    "interaction": "interaction_key",
    "file": "file_id",
}


def is_valid_key(key: Column | str, key_type: str = "file") -> Column:
    """Check whether a string starts with a key of the given type. Null input returns null."""
    return as_column(key).rlike("^" + KEY_PATTERNS[key_type])


def extract_key_field(key: Column | str, field: str, key_type: str = "file") -> Column:
    """Extract a key field, or return null if the key is invalid or its type has no such field."""
    if field not in KEY_FIELDS[key_type]:
        return lit(None).cast("string")
    group_index = KEY_FIELDS[key_type].index(field) + 1
    return nullif(
        regexp_extract(key, "^" + KEY_PATTERNS[key_type], group_index), lit("")
    )


def compose_key(key_type: str, strict: bool = False) -> Column:
    """Build a composite key from the columns named after its fields.

    If any field is null, return null, or raise an error if ``strict`` is set.
    """
    concat_args = ", '_', ".join(
        f"'{FIELD_PREFIXES[field]}', {field}" for field in KEY_FIELDS[key_type]
    )
    key = expr(f"concat({concat_args})")
    return (
        coalesce(key, raise_error(f"A {key_type} key lacks a field")) if strict else key
    )


def extract_vendor_id(valid_key: Column | str) -> Column:
    """Extract the vendor id from a key that is known to be valid."""
    return substr(substring_index(valid_key, "_", 1), lit(2))


def extract_session_key(valid_key: Column | str) -> Column:
    """Extract the session key from an id or interaction key that is known to be valid."""
    return substring_index(valid_key, "_", 2)


def extract_interaction_key(valid_id: Column | str) -> Column:
    """Extract the interaction key from an id that is known to be valid."""
    return substring_index(valid_id, "_", 3)


def extract_person_key(valid_id: Column | str) -> Column:
    """Extract the person key from an id that is known to be valid."""
    return regexp_replace(valid_id, f"(?s)^{KEY_PATTERNS['file']}.*", "V$1_P$4")


def with_id_fields(
    df: DataFrame, digits_only: bool = False, strict: bool = False
) -> DataFrame:
    """Parse ``file_id`` and add its four fields and three composite keys as columns.

    An invalid id yields all nulls, or raises an error if ``strict`` is set. ``digits_only`` strips
    the participant suffix, so ``P0042`` and ``P0042A`` are treated as the same person.
    """
    pattern = "^" + (DIGITS_ONLY_ID_PATTERN if digits_only else KEY_PATTERNS["file"])
    on_invalid = (
        "raise_error(concat('Invalid id: ', ifnull(file_id, 'null')))"
        if strict
        else "NULL"
    )
    fields = {
        field: expr(
            f"coalesce(nullif(regexp_extract(file_id, '{pattern}', {n}), ''), {on_invalid})"
        )
        for n, field in enumerate(FIELD_PREFIXES, start=1)
    }
    keys = {
        f"{key_type}_key": compose_key(key_type)
        for key_type in ("session", "interaction", "person")
    }
    return df.withColumns(fields).withColumns(keys)
