"""A chat template that round-trips any role and text losslessly.

A turn consists of ``<turn>``, the role, a newline, the text and ``</turn>``. In the role and text,
backslashes are doubled and both markers are escaped by inserting a backslash after the ``<``.
A newline in a role is escaped as a backslash followed by ``n``.
"""

from __future__ import annotations

import re

START, END = "<turn>", "</turn>"

_ESCAPE_PATTERN = re.compile(r"\\|<(?=/?turn>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
_TURN_PATTERN = re.compile(f"{START}(.*?)\n(.*?){END}", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes and turn markers."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo the escaping of a text or role."""
    return _UNESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as a (prefix, escaped text, suffix) tuple."""
    return START + escape(role).replace("\n", r"\n") + "\n", escape(text), END


def parse_turns(conversation: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(conversation)
    ]
