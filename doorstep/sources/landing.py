"""Land supplier feeds in a layout that lets warehouse jobs prune partitions."""

from collections.abc import Sequence

from doorstep.concurrency import map_concurrently
from doorstep.sources.reader import Sources, get_landed_table
from doorstep.storage.table import Table


def land(sources: Sources, feed_names: Sequence[str], location: str) -> Sources:
    """Sync all rows and declared columns of each feed to its landed table, and return the landed sources.

    All feeds are validated before any is written, so a bad delivery leaves the existing tables intact.
    """
    spark = sources.spark
    map_concurrently(spark, sources.verify, feed_names)
    map_concurrently(
        spark,
        lambda name: _sync_landed_table(
            get_landed_table(spark, location, name), sources, name
        ),
        feed_names,
    )
    return Sources(spark, location)


def _sync_landed_table(table: Table, sources: Sources, name: str) -> None:
    """Append new files incrementally. Do a full reload if a previously landed file was modified or deleted."""
    if not sources.comes_as_files(name):
        table.replace(sources.read(name))
        return
    listing = sources.spark.read.load(sources.path(name), "binaryFile")
    paths_by_fingerprint = dict(
        listing.selectExpr(
            "xxhash64(path, length, modificationTime)", "_metadata.file_path"
        ).collect()
    )
    landed_fingerprints = (
        set(table.version().notes.get("files", ())) if table.exists() else set()
    )
    table = table.noting(files=sorted(paths_by_fingerprint))
    if not landed_fingerprints or landed_fingerprints - paths_by_fingerprint.keys():
        table.replace(sources.read_files(name, list(paths_by_fingerprint.values())))
    elif new_fingerprints := paths_by_fingerprint.keys() - landed_fingerprints:
        table.append(
            sources.read_files(
                name,
                [paths_by_fingerprint[fingerprint] for fingerprint in new_fingerprints],
            )
        )
