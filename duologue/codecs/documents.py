"""JSON and JSON Lines codecs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any, NamedTuple

from duologue.codecs import DecodeError


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)


class JsonDocument(NamedTuple):
    """A parsed JSON value, with all numbers as floats, and its original source text."""

    value: Any
    text: str

    @property
    def json_type(self) -> str:
        """The top-level JSON type: ``object``, ``array`` or ``scalar``."""
        return {dict: "object", list: "array"}.get(type(self.value), "scalar")


def decode_json(content: bytes) -> JsonDocument:
    """Parse UTF-8 bytes containing exactly one JSON value."""
    try:
        text = content.decode()
        return JsonDocument(_DECODER.decode(text), text.strip(" \t\r\n"))
    except (ValueError, RecursionError) as error:
        raise DecodeError(f"not JSON: {error}") from error


def decode_json_lines(content: bytes) -> JsonDocument:
    """Parse one JSON value per line into a list. Blank lines raise ``DecodeError``."""
    lines = content.removesuffix(b"\n").split(b"\n") if content else []
    items = [decode_json(line) for line in lines]
    return JsonDocument(
        [item.value for item in items], f"[{', '.join(item.text for item in items)}]"
    )


def encode_object(members: Mapping[str, JsonDocument]) -> bytes:
    """Build a JSON object from the documents' source text, preserving numbers and escapes."""
    lines = (f"  {json.dumps(key)}: {member.text}" for key, member in members.items())
    return ("{\n" + ",\n".join(lines) + "\n}\n").encode()


def as_text(value: Any) -> str | None:
    """Return the string with characters UTF-8 cannot encode replaced, or None for non-strings."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def as_number(value: Any) -> float | None:
    """Return the value if it is a JSON number, otherwise None."""
    return value if isinstance(value, float) else None
