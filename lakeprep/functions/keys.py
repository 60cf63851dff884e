"""Expressions for parsing and building object keys."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lakeprep.functions.sql import literal

_PLACEHOLDER = re.compile(r"<(\w+)(\.\.\.)?>")


class KeyPattern:
    """An object key template such as ``rni/<keeper>/<plan_owner>/<tail...>``.

    ``<name>`` matches one non-empty path segment. ``<name...>`` may be empty or contain slashes.
    """

    def __init__(self, template: str) -> None:
        tokens = _PLACEHOLDER.split(template)
        self.template = template
        self.prefix = tokens[0]
        self.names = tokens[1::3]
        self._following = tokens[3::3]
        groups = [
            "(.*)" if is_multi_segment else "([^/]+)"
            for is_multi_segment in tokens[2::3]
        ]
        pattern = "".join(
            group + re.escape(suffix) for group, suffix in zip(groups, self._following)
        )
        self._regex = literal(rf"(?s)\A{re.escape(self.prefix)}{pattern}\z")

    def matches(self, key: str = "object_key") -> Column:
        """Return whether the key matches the template. The prefix filter is pushed down to the scan."""
        return expr(
            f"startswith({key}, {literal(self.prefix)}) AND {key} RLIKE {self._regex}"
        )

    def part(self, name: str, key: str = "object_key") -> Column:
        """Extract the value of the ``<name>`` placeholder from a matching key."""
        return expr(
            f"regexp_extract({key}, {self._regex}, {self.names.index(name) + 1})"
        )

    def select(self, objects_df: DataFrame, key: str = "object_key") -> DataFrame:
        """Filter to rows with a matching key and add a column for each placeholder."""
        placeholder_columns = {name: self.part(name, key) for name in self.names}
        return objects_df.filter(self.matches(key)).withColumns(placeholder_columns)

    def build(self, **overrides: str) -> Column:
        """Build a key from the columns named after the placeholders, or from SQL expressions in ``overrides``."""
        exprs = [literal(self.prefix)]
        for name, suffix in zip(self.names, self._following):
            exprs += [overrides.get(name, name), literal(suffix)]
        return expr(f"concat({', '.join(exprs)})")

    def format(self, **values: str) -> str:
        """Render the template with the given placeholder values."""
        return _PLACEHOLDER.sub(lambda match: values[match.group(1)], self.template)


def with_trailing_slash(location: str) -> Column:
    """Append a trailing slash to the location if it has none."""
    return expr(f"IF(endswith({location}, '/'), {location}, concat({location}, '/'))")


def parent_folder(key: str = "object_key") -> Column:
    """Return the key up to and including its last slash, or an empty string if it has none."""
    return expr(f"left({key}, length({key}) - length(substring_index({key}, '/', -1)))")


def explode_ancestor_folders(df: DataFrame, key: str = "object_key") -> DataFrame:
    """Explode each row into one row per ancestor ``folder`` of its key, at ``depth`` 1, 2, ...

    This turns a prefix match between key and location into an equi-join on ``folder``.
    """
    slash_count_sql = f"length({key}) - length(replace({key}, '/', ''))"
    return (
        df.filter(f"contains({key}, '/')")
        .withColumn("depth", expr(f"explode(sequence(1, {slash_count_sql}))"))
        .withColumn("folder", expr(f"concat(substring_index({key}, '/', depth), '/')"))
    )
