"""Helpers for rendering Python strings as Spark SQL literals."""

from __future__ import annotations

import re
from collections.abc import Iterable


def quote(text: str) -> str:
    """Return a safely escaped SQL string literal for any text."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(quote, values))})"


def in_list(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string values, or ``false`` if there are none."""
    literals = ", ".join(map(quote, sorted(values)))
    return f"({expression} IN ({literals}))" if literals else "false"
