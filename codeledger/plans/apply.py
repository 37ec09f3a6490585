"""Apply upserts to Parquet tables while rewriting as little data as possible."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row

from codeledger.model import SHUFFLE_KEY_COLUMNS
from codeledger.operators.merge import changed_keys, upsert
from codeledger.sources.scratch import materialize_if_large, scratch_scope
from codeledger.sources.tables import PartitionedTable


@scratch_scope()
def apply_upsert(
    table: PartitionedTable, batch: DataFrame, counts: Sequence[Row]
) -> None:
    """Upsert ``batch``, which must have unique keys, into ``table``.

    ``counts`` holds the ``inserted`` and ``updated`` row counts per partition. Partitions with
    updates are overwritten, insert-only partitions are appended to, and the rest are untouched.
    """
    overwrite_partitions = {table.partition_of(row) for row in counts if row.updated}
    append_partitions = {
        table.partition_of(row) for row in counts if row.inserted
    } - overwrite_partitions
    if overwrite_partitions:
        stored = table.read_partitions(overwrite_partitions)
        incoming = table.within(batch, overwrite_partitions)
        # Materialized keys have a known size. If small, joining on them shuffles neither side.
        changed_keys_df = materialize_if_large(
            changed_keys(incoming, stored), "changed-keys"
        )
        table.replace(upsert(stored, incoming, changed_keys_df))
    if append_partitions:
        stored = table.read_partitions(append_partitions)
        new_rows = table.within(batch, append_partitions).join(
            stored, SHUFFLE_KEY_COLUMNS, "left_anti"
        )
        # Copy a new release from staging as is, but rebalance small appends to existing partitions.
        has_existing_partitions = not append_partitions.isdisjoint(table.partitions())
        replace(table, rebalance=has_existing_partitions).append(new_rows)
