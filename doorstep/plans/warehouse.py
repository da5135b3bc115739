"""Access to warehouse tables, read from storage when published and otherwise derived from the feeds."""

import copy
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from doorstep.environment import Environment, Location
from doorstep.models import exposure, segments, spine, taxonomy
from doorstep.operators.frames import distinct_pairs, union_all, union_tagged
from doorstep.operators.sizing import broadcast_if_small
from doorstep.plans import documentation
from doorstep.plans.tables import MEMBERSHIP_TABLES, SPECS, TableSpec, ViewSpec
from doorstep.sources.reader import Sources
from doorstep.storage.scratch import (
    materialize,
    materialize_large,
    new_scratch_location,
)
from doorstep.storage.table import Table

# One-off builds use a fixed run timestamp so that their output is reproducible.
ONE_OFF_RUN_TIME = datetime(2026, 4, 20, tzinfo=UTC)


class Warehouse:
    """The feeds and tables of one environment.

    Reads return the stored table if it is published, and otherwise derive it from the feeds. The same
    job can therefore run against a built warehouse or directly against a raw delivery.

    Each instance has a fixed run timestamp and caches DataFrames derived from the identity graph, so
    create a new instance when new feeds arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        environment: Environment,
        *,
        sources: Sources | None = None,
        run_time: datetime | None = None,
    ) -> None:
        self.spark = spark
        self.environment = environment
        self.sources = sources or Sources.for_jobs(spark, environment)
        self.run_time = run_time or datetime.now(UTC)
        self._kept: dict[str, DataFrame] = {}
        self._keeping = threading.RLock()

    @classmethod
    def at(cls, spark: SparkSession, location: Location) -> Self:
        return cls(spark, Environment.of(location))

    @classmethod
    def one_off(
        cls,
        spark: SparkSession,
        location: Location,
        *,
        in_catalog: bool = False,
        **settings,
    ) -> Self:
        """Create an empty warehouse in shared scratch space, to build tables without affecting a deployment."""
        base_env = Environment.of(location)
        target_location = new_scratch_location(spark, "warehouse")
        database = f"doorstep_{uuid.uuid4().hex[:12]}" if in_catalog else None
        environment = Environment(
            base_env.source_location,
            target_location,
            database,
            base_env.landing_location,
            **settings,
        )
        return cls(
            spark,
            replace(environment, deliveries=base_env.deliveries),
            run_time=ONE_OFF_RUN_TIME,
        )

    def arrived(self, **period) -> Self:
        """Return a shallow copy of this warehouse, limited to the deliveries selected by `Sources.arrived`."""
        warehouse = copy.copy(self)
        warehouse.sources = self.sources.arrived(**period)
        return warehouse

    def using(self, **feeds: DataFrame) -> Self:
        """Return a warehouse over the same tables, with the given feeds overridden."""
        return type(self)(
            self.spark,
            self.environment,
            sources=self.sources.using(**feeds),
            run_time=self.run_time,
        )

    def feed(self, name: str) -> DataFrame:
        return self.sources.read(name)

    def table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.environment.target_location}/{name}",
            SPECS[name].layout,
            documentation.get_table_metadata(name),
            documentation.column_notes(name),
        )

    def is_stored(self, name: str) -> bool:
        return isinstance(SPECS[name], TableSpec) and self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read all rows and columns of a table or view."""
        spec = SPECS[name]
        if isinstance(spec, ViewSpec):
            return self.spark.sql(spec.sql, table=self.read_for_consumers(spec.table))
        return self.table(name).read() if self.is_stored(name) else spec.build(self)

    def reusable(self, name: str) -> DataFrame:
        """Read a table for repeated use. If it isn't stored, materialize it to avoid recomputation."""
        return self.read(name) if self.is_stored(name) else materialize(self.read(name))

    def read_for_consumers(self, name: str) -> DataFrame:
        """Read a table and rename its id columns to the names this environment's consumers expect."""
        return self.read(name).withColumnsRenamed(self.environment.id_names)

    def snapshot(self, table_names: Sequence[str]) -> dict[str, DataFrame]:
        """Return a snapshot of the given stored tables, with the four membership tables unioned into one."""
        membership_tables = set(MEMBERSHIP_TABLES.values())
        tables = {
            name: self.read(name)
            for name in table_names
            if name not in membership_tables and self.is_stored(name)
        }
        if membership_tables <= set(table_names):
            tables["taxonomy_household_segments"] = self.memberships()
        return tables

    def persons(self) -> DataFrame:
        """Return every household in the identity graph with its representative `luid`."""
        return self._once(
            "persons",
            lambda: materialize_large(
                spine.select_representative_persons(self.feed("id_graph_raw"))
            ),
        )

    def spine(self, *attributes: str) -> DataFrame:
        """Return `household_id`, `luid` and the given attributes for every household."""
        columns = ["household_id", "luid", *attributes]
        if self.is_stored("household_spine"):
            return self.read("household_spine").select(*columns)
        return spine.build_spine(
            self.persons(), self.feed("consumer_attributes"), self.run_time, columns
        )

    def bridge(self) -> DataFrame:
        """Return the bridge table linking identities to households."""
        if self.is_stored("identity_bridge"):
            return self.read("identity_bridge")
        return self._once(
            "bridge",
            lambda: materialize_large(self.read("identity_bridge").drop("hh_group_id")),
        )

    def directory(self) -> DataFrame:
        """Return the best-matching household for each identity and viewer state."""
        if "directory" in self._kept:
            return self._kept["directory"]
        return exposure.build_household_directory(self.bridge(), self.spine("state"))

    def keep_directory(self) -> DataFrame:
        """Materialize and cache the household directory for reuse across loads."""
        return self._once("directory", lambda: materialize(self.directory()))

    def converted(self) -> DataFrame:
        """Return the converted households for each campaign."""
        return exposure.resolve_conversions(self.feed("conversions"), self.bridge())

    def exposure(self, *columns: str) -> DataFrame:
        """Return `campaign_id`, `household_id` and the given columns for every exposure."""
        output_columns = [*exposure.REACH_KEY, *columns]
        if self.is_stored("campaign_exposure"):
            return self.read("campaign_exposure").select(*output_columns)
        # Pass the few requested columns through identity resolution to avoid joining back to the impression log.
        log_columns = [
            name
            for name in exposure.LOG_COLUMNS
            if name in exposure.RESOLUTION_COLUMNS or name in columns
        ]
        exposure_df = exposure.resolve_impressions(
            self.feed("impressions").select(*log_columns), self.directory()
        )
        non_conversion_columns = [
            name for name in output_columns if name not in exposure.CONVERSION_COLUMNS
        ]
        if non_conversion_columns != output_columns:
            exposure_df = exposure.flag_conversions(
                exposure_df.select(*non_conversion_columns), self.converted()
            )
        return exposure_df.select(*output_columns)

    def taxonomy(self) -> DataFrame:
        """Return the taxonomy's named segments with their hierarchy levels."""
        if self.is_stored("taxonomy_metadata"):
            return taxonomy.filter_segments(self.read("taxonomy_metadata"))
        return taxonomy.split_segment_levels(self.feed("taxonomy_raw"))

    def memberships(self) -> DataFrame:
        """Union the four membership tables, tagging each row with its `id_type`."""
        return union_tagged(
            {id_type: self.read(name) for id_type, name in MEMBERSHIP_TABLES.items()},
            "id_type",
        )

    def taxonomy_members(self, *labels: str, where: Column | None = None) -> DataFrame:
        """Return households with the given label columns of their taxonomy segments, such as `category`.

        `where` filters segments before any shuffle. The result may contain duplicates, because deduplicating
        would add a shuffle and most callers apply an aggregation that duplicates don't affect.
        """
        segments_df = (
            self.taxonomy() if where is None else self.taxonomy().filter(where)
        )
        segments_df = segments_df.selectExpr(
            "bigint(segment) AS segment",
            *[label for label in labels if label != "segment"],
        )
        if not self.is_stored("segment_fact"):
            active_df = taxonomy.filter_active_memberships(
                self.feed("taxonomy_memberships"), segments_df
            )
            return taxonomy.resolve_household_labels(active_df, self.bridge(), labels)
        lookup_df = broadcast_if_small(
            segments_df.withColumn("segment_id", col("segment").cast("string"))
        )
        members_df = self.segment_members(taxonomy.SOURCE).join(lookup_df, "segment_id")
        return members_df.select("household_id", *labels)

    def segment_members(self, *sources: str) -> DataFrame:
        """Return the `segment_fact` rows for the given audience sources, or for all sources by default."""
        sources = sources or segments.SOURCES
        if self.is_stored("segment_fact"):
            return self.read("segment_fact").filter(
                col("segment_source").isin(*sources)
            )
        return self.derive_segment_members(sources)

    def members_of(self, segments_df: DataFrame) -> DataFrame:
        """Return the `segment_fact` rows for the given segments, resolving only those if the table isn't stored."""
        warehouse = self
        if not self.is_stored("segment_fact"):
            segments_df = materialize(segments_df)
            for source, (feed, column) in segments.SEGMENT_IDS.items():
                ids_df = segments_df.filter(col("segment_source") == source).selectExpr(
                    "segment_id AS chosen_id"
                )
                join_condition = expr(f"string({column}) = chosen_id")
                filtered_df = self.feed(feed).join(
                    broadcast_if_small(ids_df), join_condition, "left_semi"
                )
                warehouse = warehouse.using(**{feed: filtered_df})
        return warehouse.segment_members().join(
            broadcast_if_small(segments_df), list(segments.SEGMENT_KEY), "left_semi"
        )

    def derive_segment_members(self, sources: Sequence[str]) -> DataFrame:
        """Resolve audience sources to households and union them. Sources are disjoint, so need no deduplication."""
        resolvers = {
            "viewing": lambda: segments.resolve_viewing_members(
                self.feed("viewing_segments"), self.bridge()
            ),
            "taxonomy": self._taxonomy_pairs,
            "device": lambda: segments.resolve_device_members(
                self.read("device_audience_copy"), self.bridge()
            ),
            "persona": lambda: self.read("persona_segments"),
        }
        return union_all(resolvers[source]() for source in sources)

    def _taxonomy_pairs(self) -> DataFrame:
        if any(map(self.is_stored, MEMBERSHIP_TABLES.values())):
            pairs_df = distinct_pairs(self.memberships(), "household_id", "segment_id")
            return pairs_df.withColumn("segment_source", lit(taxonomy.SOURCE))
        return taxonomy.resolve_memberships(
            self.feed("taxonomy_memberships"), self.taxonomy(), self.bridge()
        )

    def _once(self, cache_key: str, compute: Callable[[], DataFrame]) -> DataFrame:
        with self._keeping:
            if cache_key not in self._kept:
                self._kept[cache_key] = compute()
            return self._kept[cache_key]
