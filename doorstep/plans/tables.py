"""Warehouse table and view definitions: dependencies, build cadence, storage layout and quality checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import TYPE_CHECKING, ClassVar

from pyspark.sql import DataFrame

from doorstep.functions.identities import ID_TYPES
from doorstep.models import bridge, exposure, profiles, segments, spine, taxonomy
from doorstep.plans.exposure_loads import load_new_days
from doorstep.quality.checks import (
    WARN,
    Check,
    accepted_range,
    accepted_values,
    not_null,
    relationships,
    unique,
)
from doorstep.storage.merge import insert_missing
from doorstep.storage.table import TableLayout, Table

if TYPE_CHECKING:
    from doorstep.plans.warehouse import Warehouse

MONTHLY = "monthly"
NIGHTLY = "nightly"
ON_DEMAND = "on demand"

MEMBERSHIP_TABLES = {id_type: f"taxonomy_segments_{id_type}" for id_type in ID_TYPES}
MEMBERSHIP_KEY = ("household_id", "segment_id")


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table.

    `build` returns the full table. If `merge` is set, the table is updated incrementally instead of being
    overwritten, unless a full refresh is requested and the table is not `protected`. Dependencies that
    aren't stored are derived from their feeds if listed in `reads`, and skipped if in `reads_if_stored`.
    """

    name: str
    cadence: str
    build: Callable[[Warehouse], DataFrame]
    feeds: Sequence[str] = ()
    reads: Sequence[str] = ()
    reads_if_stored: Sequence[str] = ()
    layout: TableLayout = field(default_factory=TableLayout)
    checks: Sequence[Check] = ()
    merge: Callable[[Warehouse, Table], None] | None = None
    protected: bool = False


@dataclass(frozen=True)
class ViewSpec:
    """The definition of a non-materialized view. In `sql`, `{table}` refers to the consumer-facing base table."""

    name: str
    cadence: str
    table: str
    sql: str

    feeds: ClassVar[Sequence[str]] = ()
    reads_if_stored: ClassVar[Sequence[str]] = ()
    checks: ClassVar[Sequence[Check]] = ()

    @property
    def reads(self) -> Sequence[str]:
        return (self.table,)


def _profile(
    name: str,
    key: str,
    build: Callable[[Warehouse], DataFrame],
    feeds: Sequence[str] = (),
) -> TableSpec:
    return TableSpec(
        name,
        MONTHLY,
        build,
        feeds=feeds,
        reads=["household_spine"],
        # Like the spine, a profile has one row per key, so sort within partitions without a shuffle.
        layout=TableLayout(cluster_by=("partition_date", key), gather=None),
        checks=[*not_null(key, "partition_date"), unique("partition_date", key)],
    )


def _consumer_profile_spec(name: str, attributes: dict) -> TableSpec:
    def build(w: Warehouse) -> DataFrame:
        return profiles.build_consumer_profile(
            w.spine("partition_date"), w.feed("consumer_attributes"), attributes
        )

    return _profile(name, "household_id", build, ["consumer_attributes"])


def _membership_spec(id_type: str) -> TableSpec:
    def build(w: Warehouse) -> DataFrame:
        return taxonomy.resolve_memberships(
            w.feed("taxonomy_memberships"), w.taxonomy(), w.bridge(), [id_type]
        )

    return TableSpec(
        MEMBERSHIP_TABLES[id_type],
        NIGHTLY,
        build,
        feeds=["taxonomy_memberships"],
        reads=["taxonomy_metadata", "identity_bridge"],
        merge=lambda w, table: insert_missing(table, build(w), MEMBERSHIP_KEY),
    )


# Listed in dependency order: each entry must come after the tables it reads.
_SPECS = [
    TableSpec(
        "household_spine",
        MONTHLY,
        lambda w: spine.build_spine(
            w.persons(), w.feed("consumer_attributes"), w.run_time
        ),
        feeds=["id_graph_raw", "consumer_attributes"],
        # There is one row per household, so no shuffle is needed to co-locate keys.
        layout=TableLayout(cluster_by=("household_id",), gather=None),
        checks=[
            *not_null("household_id", "partition_date"),
            unique("household_id"),
            accepted_range("income", 0, 200_000, WARN),
        ],
    ),
    TableSpec(
        "identity_bridge",
        NIGHTLY,
        lambda w: bridge.build_bridge(
            w.feed("id_graph_raw"),
            w.spine() if w.is_stored("household_spine") else None,
        ),
        feeds=["id_graph_raw"],
        reads_if_stored=["household_spine"],
        # Deduplication has already co-located each identity's links, so only sort within partitions.
        layout=TableLayout(
            partition_by="id_type", cluster_by=("identity",), gather=None
        ),
        checks=[unique(*bridge.IDENTITY_KEY, "household_id")],
    ),
    TableSpec(
        "taxonomy_metadata",
        NIGHTLY,
        lambda w: taxonomy.build_metadata(w.feed("taxonomy_raw")),
        feeds=["taxonomy_raw"],
    ),
    TableSpec(
        "device_audience_copy",
        NIGHTLY,
        lambda w: segments.copy_device_audiences(w.feed("device_audiences")),
        feeds=["device_audiences"],
        layout=TableLayout(cluster_by=("device_id",), gather="range"),
        checks=[
            *not_null("device_id", "audience_name"),
            unique("device_id", "audience_name"),
        ],
    ),
    TableSpec(
        "persona_segments",
        NIGHTLY,
        lambda w: segments.build_persona_segments(
            w.persons(), w.feed("consumer_attributes"), w.feed("persona_codes")
        ),
        feeds=["id_graph_raw", "consumer_attributes", "persona_codes"],
    ),
    TableSpec(
        "campaign_exposure",
        NIGHTLY,
        lambda w: exposure.build_exposure(
            w.feed("impressions"), w.directory(), w.converted()
        ),
        feeds=["impressions", "conversions"],
        reads=["identity_bridge", "household_spine"],
        layout=TableLayout(partition_by="event_date", gather=None),
        checks=[
            *not_null("household_id", "has_conversion", "transaction_id", "event_date"),
            unique("transaction_id", expensive=True),
            relationships(
                "household_id", "household_spine", "household_id", expensive=True
            ),
        ],
        merge=lambda w, table: load_new_days(
            table, w.feed("impressions"), w.directory(), w.converted()
        ),
        protected=True,
    ),
    *map(_membership_spec, ID_TYPES),
    TableSpec(
        "segment_lookup",
        NIGHTLY,
        lambda w: segments.build_lookup(
            w.taxonomy(),
            w.feed("viewing_segments"),
            w.read("device_audience_copy"),
            w.feed("persona_codes"),
        ),
        feeds=["viewing_segments", "persona_codes"],
        reads=["taxonomy_metadata", "device_audience_copy"],
        checks=[
            *not_null("segment_id", "segment_source"),
            unique(*segments.SEGMENT_KEY),
            accepted_values("segment_source", segments.SOURCES),
        ],
    ),
    _profile(
        "individual_profile",
        "household_id",
        lambda w: profiles.build_individual_profile(w.read("household_spine")),
    ),
    _profile(
        "household_profile",
        "hh_group_id",
        lambda w: profiles.build_household_profile(w.read("household_spine")),
    ),
    _consumer_profile_spec("purchase_profile", profiles.PURCHASE_ATTRIBUTES),
    _consumer_profile_spec("media_profile", profiles.MEDIA_ATTRIBUTES),
    TableSpec(
        "segment_fact",
        NIGHTLY,
        lambda w: w.derive_segment_members(segments.SOURCES),
        feeds=["viewing_segments"],
        reads=[
            "identity_bridge",
            "device_audience_copy",
            "persona_segments",
            *MEMBERSHIP_TABLES.values(),
        ],
        layout=TableLayout(cluster_by=("segment_id",)),
        checks=[
            *not_null("household_id", "segment_id", "segment_source"),
            unique("household_id", *segments.SEGMENT_KEY, expensive=True),
            accepted_values("segment_source", segments.SOURCES),
        ],
    ),
    TableSpec(
        "known_identity_memberships",
        ON_DEMAND,
        lambda w: taxonomy.filter_known_identities(
            w.feed("taxonomy_memberships"), w.read("identity_bridge")
        ),
        feeds=["taxonomy_memberships"],
        reads=["identity_bridge"],
    ),
    ViewSpec(
        "spine_compatibility_view", MONTHLY, "household_spine", "SELECT * FROM {table}"
    ),
    ViewSpec(
        "taxonomy_categories",
        NIGHTLY,
        "taxonomy_metadata",
        "SELECT category FROM {table} WHERE record_type = 'segment' GROUP BY category ORDER BY category",
    ),
]

SPECS: dict[str, TableSpec | ViewSpec] = {spec.name: spec for spec in _SPECS}


def get_scheduled_tables(*cadences: str) -> list[str]:
    """Return the names of the tables and views with the given cadences, in dependency order."""
    return [name for name, spec in SPECS.items() if spec.cadence in cadences]


def get_source_feeds(table_names: Sequence[str]) -> list[str]:
    """Return the supplier feeds that the given tables read directly."""
    return list(
        dict.fromkeys(feed for name in table_names for feed in SPECS[name].feeds)
    )
