"""SQL expressions for counting and splitting lines in whole-file text."""

from __future__ import annotations


def line_count(text: str) -> str:
    """Return SQL that counts lines. A trailing newline does not add an empty line."""
    newline_count_sql = (
        rf"octet_length({text}) - octet_length(replace({text}, '\n', ''))"
    )
    return rf"({newline_count_sql} + IF({text} = '' OR endswith({text}, '\n'), 0, 1))"


def split_lines(text: str) -> str:
    """Return SQL that splits text into an array of lines without their newlines."""
    return rf"slice(split({text}, '\n'), 1, {line_count(text)})"
