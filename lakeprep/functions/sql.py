"""Quoting and escaping for SQL literals and identifiers."""

from __future__ import annotations


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, also preventing ``${...}`` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
