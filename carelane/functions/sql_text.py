"""Spark SQL text helpers for expressions that are stored with a saved model."""

from __future__ import annotations


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value`` (backslash and quote escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
