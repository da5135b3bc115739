"""Report entry points that read from a location containing a warehouse or its raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doorstep.environment import Location
from doorstep.models import taxonomy
from doorstep.models.spine import DEMOGRAPHICS, LIST_ATTRIBUTES
from doorstep.operators.frames import union_tagged
from doorstep.plans.documentation import LIST, PICK_LIST, get_tagged_columns
from doorstep.plans.queries import EARLIER_RUN_DATE, MEMBERSHIP_RETENTION_START
from doorstep.plans.warehouse import Warehouse
from doorstep.reports import attribution, campaigns, households, identity, segments
from doorstep.reports.crosswalk import build_crosswalk
from doorstep.reports.journeys import compute_removal_effects
from doorstep.reports.resolution import explain_resolution
from doorstep.storage.scratch import materialize


def household_attribute_values(spark: SparkSession, location: Location) -> DataFrame:
    """Explode the spine's comma-separated lists into one row per household and label."""
    return households.explode_list_attributes(
        Warehouse.at(spark, location).spine(*LIST_ATTRIBUTES), LIST_ATTRIBUTES
    )


def household_spend_levels(spark: SparkSession, location: Location) -> DataFrame:
    """Unpivot spend levels into one row per household and purchase category."""
    warehouse = Warehouse.at(spark, location)
    return households.unpivot_spend_levels(
        warehouse.spine(), warehouse.feed("consumer_attributes")
    )


def household_identifier_counts(spark: SparkSession, location: Location) -> DataFrame:
    """Count persons, mobile IDs, IP addresses, connected TVs, email addresses and phones per household."""
    return households.count_identifiers(
        Warehouse.at(spark, location).feed("id_graph_raw")
    )


def purchase_bucket_levels(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the distribution of spend levels by income bucket and purchase category."""
    warehouse = Warehouse.at(spark, location)
    return households.compute_spend_distribution(
        warehouse.spine(), warehouse.feed("consumer_attributes")
    )


def column_value_catalog(spark: SparkSession, location: Location) -> DataFrame:
    """Return value counts for the columns tagged for the analytics platform's pick lists."""
    warehouse = Warehouse.at(spark, location)
    readers = {
        "campaign_exposure": warehouse.exposure,
        "household_spine": warehouse.spine,
        # Only taxonomy segments have levels, so skip reading the other suppliers' feeds.
        "segment_lookup": taxonomy.describe_segments(warehouse.taxonomy()).select,
    }

    def count_values(table: str) -> DataFrame:
        columns = get_tagged_columns(table, PICK_LIST)
        return households.value_counts(
            readers[table](*columns), columns, get_tagged_columns(table, LIST)
        )

    return union_tagged({table: count_values(table) for table in readers}, "table_name")


def viewing_panel_weights(
    spark: SparkSession, location: Location, sweeps: int = 20
) -> DataFrame:
    """Compute raking weights that align the TV viewing panel with all households on age, income and home ownership."""
    warehouse = Warehouse.at(spark, location)
    panel = (
        warehouse.segment_members("viewing")
        .selectExpr("household_id", "true AS in_panel")
        .distinct()
    )
    population = (
        warehouse.spine(*households.WEIGHTING_ATTRIBUTES)
        .drop("luid")
        .join(panel, "household_id", "left")
    )
    return households.rake_panel(materialize(population), sweeps)


def segment_name_conflicts(spark: SparkSession, location: Location) -> DataFrame:
    """Find segment IDs with multiple names and names with multiple IDs, which make searches ambiguous."""
    return segments.find_name_conflicts(
        Warehouse.at(spark, location).reusable("segment_lookup")
    )


def segment_sizes(spark: SparkSession, location: Location) -> DataFrame:
    """Count households per segment, including empty segments."""
    warehouse = Warehouse.at(spark, location)
    return segments.sizes(
        warehouse.segment_members(), warehouse.read("segment_lookup"), warehouse.spine()
    )


def segment_affinity_top(
    spark: SparkSession, location: Location, limit: int = 10
) -> DataFrame:
    """Return each segment's `limit` most similar segments by household overlap."""
    warehouse = Warehouse.at(spark, location)
    return segments.compute_top_affinities(
        warehouse.reusable("segment_fact"), warehouse.spine(), limit
    )


def taxonomy_rollup_reach(spark: SparkSession, location: Location) -> DataFrame:
    """Count distinct households for each taxonomy node, including its descendants."""
    warehouse = Warehouse.at(spark, location)
    return segments.compute_rollup_reach(
        warehouse.taxonomy_members("segment"), warehouse.taxonomy()
    )


def taxonomy_deepest_segments(spark: SparkSession, location: Location) -> DataFrame:
    """Return each household's deepest segment in every taxonomy branch, across all its identities."""
    warehouse = Warehouse.at(spark, location)
    return segments.get_deepest_segments(
        warehouse.taxonomy_members("segment"), warehouse.taxonomy()
    )


def taxonomy_leaf_reduction(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the share of memberships that leaf filtering removes per category, to show where it is worth the cost."""
    warehouse = Warehouse.at(spark, location)
    taxonomy_segments = warehouse.taxonomy()
    feed = warehouse.feed("taxonomy_memberships").filter("identity IS NOT NULL")
    return segments.compute_leaf_reduction(
        taxonomy.filter_active_memberships(
            feed, taxonomy_segments.select("segment", "category")
        ),
        taxonomy_segments,
    )


def segment_source_coverage(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the overlap in household coverage between the four audience sources, by state."""
    warehouse = Warehouse.at(spark, location)
    return segments.compute_source_coverage(
        warehouse.segment_members(), warehouse.spine("state")
    )


def segment_membership_changes(
    spark: SparkSession,
    location: Location,
    earlier_before: date = EARLIER_RUN_DATE,
    later_since: date = MEMBERSHIP_RETENTION_START,
) -> DataFrame:
    """Compute household churn per segment between two membership feed snapshots, resolving both in one pass."""
    warehouse = Warehouse.at(spark, location)
    load_date = col("load_date")
    flags = {
        "is_earlier": load_date < lit(earlier_before),
        "is_later": load_date >= lit(later_since),
    }
    feed = (
        warehouse.feed("taxonomy_memberships")
        .withColumns(flags)
        .filter("is_earlier OR is_later")
    )
    active = taxonomy.filter_active_memberships(
        feed, warehouse.taxonomy().select("segment")
    )
    return segments.compute_churn(
        taxonomy.resolve_household_labels(
            active, warehouse.bridge(), ["segment", *flags]
        )
    )


def identity_match_rates(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the match rate of each supplier's feed against the identity bridge."""
    warehouse = Warehouse.at(spark, location)
    return identity.compute_match_rates(warehouse.feed, warehouse.bridge())


def shared_identities(spark: SparkSession, location: Location) -> DataFrame:
    """Find identities linked to multiple households and count the ad log entries they make ambiguous."""
    warehouse = Warehouse.at(spark, location)
    return identity.shared_identities(
        warehouse.bridge(), warehouse.spine("state"), warehouse.feed("impressions")
    )


def impression_household_match(spark: SparkSession, location: Location) -> DataFrame:
    """Explain how each ad transaction was resolved to a household, including unmatched transactions."""
    warehouse = Warehouse.at(spark, location)
    return explain_resolution(
        warehouse.feed("impressions"), warehouse.directory(), warehouse.bridge()
    )


def graph_household_crosswalk(spark: SparkSession, location: Location) -> DataFrame:
    """Map each of the second supplier's households to the warehouse household sharing the most identities."""
    warehouse = Warehouse.at(spark, location)
    return build_crosswalk(warehouse.bridge(), warehouse.feed("second_id_graph"))


def second_graph_match_gain(spark: SparkSession, location: Location) -> DataFrame:
    """Count the additional log entries that the second supplier's identity graph would resolve."""
    warehouse = Warehouse.at(spark, location)
    return identity.compute_match_gain(
        warehouse.feed("impressions"),
        warehouse.bridge(),
        warehouse.feed("second_id_graph"),
    )


def household_identity_clusters(spark: SparkSession, location: Location) -> DataFrame:
    """Cluster households connected by shared identities to detect duplicates and over-linking."""
    warehouse = Warehouse.at(spark, location)
    return identity.cluster_households(warehouse.bridge(), warehouse.spine())


def campaign_performance(spark: SparkSession, location: Location) -> DataFrame:
    """Compute delivery, household reach, frequency, revenue and conversions per campaign."""
    return campaigns.compute_performance(
        Warehouse.at(spark, location).exposure("has_conversion", "revenue", "net_value")
    )


def campaign_frequency_response(spark: SparkSession, location: Location) -> DataFrame:
    """Compute household counts and conversion rates by campaign and exposure frequency."""
    return campaigns.compute_frequency_response(
        Warehouse.at(spark, location).exposure("has_conversion")
    )


def campaign_reach_curve(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each campaign's daily, new, trailing and cumulative household reach."""
    return campaigns.compute_reach_curve(
        Warehouse.at(spark, location).exposure("event_date")
    )


def delivery_rollup(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate exposures, reach and revenue by advertiser, campaign and media market, with subtotals."""
    return campaigns.compute_delivery_rollup(
        Warehouse.at(spark, location).exposure("advertiser", "visitor_dma", "revenue")
    )


def placement_flight_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Reconcile the ad log with bookings to find out-of-flight delivery and unbooked or undelivered placements."""
    warehouse = Warehouse.at(spark, location)
    return campaigns.audit_flight_dates(
        warehouse.feed("impressions"), warehouse.feed("placement_mapping")
    )


def campaign_platform_reach(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each campaign's total, exclusive and first-touch household reach on TV, mobile and desktop."""
    exposure = Warehouse.at(spark, location).exposure(
        "platform_group", "event_start_time", "transaction_id"
    )
    return campaigns.compute_platform_reach(exposure)


def campaign_overlap(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the duplicated household reach for each pair of campaigns."""
    return campaigns.overlap(Warehouse.at(spark, location).exposure())


def campaign_demographics(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each campaign's reach and conversions by household demographics."""
    warehouse = Warehouse.at(spark, location)
    return campaigns.compute_demographics(
        warehouse.exposure("has_conversion"),
        warehouse.spine(*DEMOGRAPHICS),
        DEMOGRAPHICS,
    )


def campaign_segment_index(
    spark: SparkSession, location: Location, limit: int = 20, min_households: int = 5
) -> DataFrame:
    """Return each campaign's top-converting segments with at least `min_households` exposed households."""
    warehouse = Warehouse.at(spark, location)
    exposure = warehouse.exposure("has_conversion")
    return campaigns.rank_segments_by_conversion(
        exposure, warehouse.segment_members(), limit, min_households
    )


def frequency_cap_breaches(
    spark: SparkSession, location: Location, cap: int = 3, hours: int = 24
) -> DataFrame:
    """Compute the count and cost of exposures over a rolling frequency cap, per household and campaign."""
    exposure = Warehouse.at(spark, location).exposure(
        "event_start_time", "transaction_id", "revenue"
    )
    return campaigns.find_cap_breaches(exposure, cap, hours)


def conversion_lift(
    spark: SparkSession, location: Location, stratum: str = "income_bucket"
) -> DataFrame:
    """Compute each campaign's conversion lift by comparing exposed and unexposed households within each stratum."""
    warehouse = Warehouse.at(spark, location)
    return campaigns.lift(
        warehouse.exposure(), warehouse.converted(), warehouse.spine(stratum), stratum
    )


def _load_timelines(spark: SparkSession, location: Location) -> attribution.Timelines:
    warehouse = Warehouse.at(spark, location)
    exposure = warehouse.exposure("transaction_id", "placement_id", "event_start_time")
    return attribution.build_timelines(
        exposure, warehouse.feed("conversions"), warehouse.bridge()
    )


def last_touch_attribution(
    spark: SparkSession, location: Location, lookback_days: int = 14
) -> DataFrame:
    """Attribute each conversion to its household's latest exposure to the campaign within the lookback window."""
    return attribution.attribute_last_touch(
        _load_timelines(spark, location), lookback_days
    )


def conversion_lag_distribution(
    spark: SparkSession, location: Location, lookback_days: int = 14
) -> DataFrame:
    """Compute each campaign's distribution of days from last touch to conversion, to help choose a lookback window."""
    return attribution.compute_lag_distribution(
        last_touch_attribution(spark, location, lookback_days)
    )


def multi_touch_attribution(
    spark: SparkSession,
    location: Location,
    lookback_days: int = 14,
    half_life_days: int = 7,
) -> DataFrame:
    """Compute each placement's conversion credit under linear and time-decay attribution."""
    return attribution.attribute_multi_touch(
        _load_timelines(spark, location), lookback_days, half_life_days
    )


def path_removal_attribution(spark: SparkSession, location: Location) -> DataFrame:
    """Credit each site by its removal effect: the drop in conversion probability when it is removed from journeys."""
    exposure = Warehouse.at(spark, location).exposure(
        "has_conversion", "site_id", "event_start_time", "transaction_id"
    )
    return compute_removal_effects(exposure)
