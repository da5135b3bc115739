"""Merge a batch into a published table. Each merge is atomic and idempotent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorstep.operators.frames import select_by_name
from doorstep.operators.narrowing import bloom_prefilter
from doorstep.operators.sizing import broadcast_if_small, is_small
from doorstep.storage.catalog import in_buckets
from doorstep.storage.scratch import materialize, materialize_large
from doorstep.storage.table import Table, TableVersion


def get_partition_values(table: Table, df: DataFrame) -> list:
    """Return the distinct values of the table's partition column in `df`. Collects only one row per partition."""
    return [row[0] for row in df.select(table.layout.partition_by).distinct().collect()]


def insert_missing(table: Table, snapshot: DataFrame, key: Sequence[str]) -> None:
    """Insert rows with new keys, leaving existing rows unchanged. Keys must be unique and non-null."""
    table.append(
        snapshot.join(table.read().select(*key), list(key), "left_anti")
        if table.exists()
        else snapshot
    )


def insert_missing_bucketed(table: Table, batch: DataFrame) -> None:
    """Like `insert_missing`, for a small batch and a table bucketed by its key. Existing rows are not shuffled."""
    key = list(table.layout.cluster_by)
    num_buckets = table.layout.buckets
    if not table.exists():
        table.replace(batch.repartition(num_buckets, *key))
        return
    batch = materialize_large(batch)
    with in_buckets(table) as existing_df:
        existing_keys = bloom_prefilter(existing_df.select(*key), batch, key)
        table.append(
            batch.repartition(num_buckets, *key).join(existing_keys, key, "left_anti")
        )


def upsert(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    matched_df: DataFrame | None = None,
) -> None:
    """Upsert the batch into a partitioned table, replacing rows with the same key in any partition.

    The batch is written once, directly in the table's layout. Finding matches scans only the existing
    keys, and the scan is skipped if the caller passes the matching rows as `matched_df`.
    Keys must be unique and non-null.
    """
    if not table.exists():
        table.replace(batch)
        return
    base = table.version()
    added = table.write(select_by_name(batch, base.schema.names))
    batch_keys = table.read(added).select(*key)
    existing_df = (
        bloom_prefilter(table.read(base), batch_keys, key)
        if matched_df is None
        else matched_df
    )
    replaced_df = existing_df.select(*key, table.layout.partition_by).join(
        batch_keys, list(key), "left_semi"
    )
    replace_rows(table, base, materialize(replaced_df), added, key)


def replace_rows(
    table: Table,
    base: TableVersion,
    deletes: DataFrame,
    added: TableVersion,
    key: Sequence[str],
) -> None:
    """Delete rows by key and publish the staged `added` rows. Only partitions with deletes are rewritten."""
    staged = [added]
    affected_partitions = get_partition_values(table, deletes)
    if affected_partitions:
        retained_df = table.read(base, affected_partitions).join(
            broadcast_if_small(deletes), list(key), "left_anti"
        )
        # Deletes are usually small enough to broadcast, so the retained rows are rewritten without a shuffle.
        staged.append(
            table.gathering(not is_small(deletes)).write(
                select_by_name(retained_df, base.schema.names)
            )
        )
    table.amend(base, staged, affected_partitions)
