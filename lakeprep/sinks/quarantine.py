"""Write valid and quarantined records in a single pass.

Both share a root path, in the partitions ``part=records`` and ``part=quarantine``, and each can be
read as a standalone table. Two separate writes would require caching the entire input or parsing it
twice, just for a few malformed lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, expr, struct

from lakeprep.sinks.tables import truncate_partitions, read_table, save_table

PART_COLUMN = "part"
RECORDS_PARTITION = f"{PART_COLUMN}=records"
QUARANTINE_PARTITION = f"{PART_COLUMN}=quarantine"


def write_with_quarantine(
    parsed_df: DataFrame, path: str, partition_by: Sequence[str], rebalance: bool = True
) -> DataFrame:
    """Write rows where ``is_record`` is true to the table, and quarantine the rest with their ``body``.

    Each partition present in the input is overwritten in both the table and the quarantine.
    Returns the full records table.
    """
    part = expr("IF(is_record, 'records', 'quarantine')")
    body = expr("IF(is_record, NULL, body)")
    df = parsed_df.withColumns({PART_COLUMN: part, "body": body}).drop("is_record")
    partition_columns = [PART_COLUMN, *partition_by]
    observation = Observation()
    output_df = df.hint("rebalance", *partition_columns) if rebalance else df
    save_table(
        output_df.observe(
            observation, collect_set(struct(*partition_columns)).alias("written")
        ),
        path,
        partition_columns,
        rebalance=False,
    )
    written_partitions = set(map(tuple, observation.get["written"]))
    affected_partitions = {
        (target, *values)
        for _, *values in written_partitions
        for target in ("records", "quarantine")
    }
    truncate_partitions(
        df, path, partition_columns, affected_partitions - written_partitions
    )
    return read_table(
        df.sparkSession,
        f"{path}/{RECORDS_PARTITION}",
        df.drop(PART_COLUMN, "body").schema,
    )
