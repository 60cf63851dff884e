"""Logging for data quality findings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("lakeprep")


def log_findings(
    findings_df: DataFrame, description: str, level: int = logging.WARNING
) -> int:
    """Log the row count and one example if ``findings_df`` is not empty, and return the count."""
    count, example = findings_df.selectExpr(
        "count(*)", "min(to_json(struct(*)))"
    ).collect()[0]
    if count:
        log.log(level, "%s: %d, for example %s", description, count, example)
    return count
