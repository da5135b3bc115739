"""Streaming queries that replay historical feed data and run until it has all been processed."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.concurrency import map_concurrently
from doorstep.environment import Location
from doorstep.models.exposure import SUMMARY_COLUMNS
from doorstep.plans.warehouse import Warehouse
from doorstep.storage.scratch import new_scratch_location
from doorstep.streaming.conversions import ConversionMatch
from doorstep.streaming.delivery import DeviceSessions, HourlyDelivery
from doorstep.streaming.exposure import CampaignExposure
from doorstep.streaming.feeds import replay_feed
from doorstep.streaming.job import StreamJob
from doorstep.streaming.memberships import MembershipStatus, TaxonomySegments

REPLAY_BATCHES = 3


def _run_from_history(
    spark: SparkSession, location: Location, job_class: type[StreamJob], batches: int
) -> DataFrame:
    warehouse = Warehouse.at(spark, location)

    def create_stream(feed: str) -> DataFrame:
        return replay_feed(warehouse.sources, feed, job_class.feeds[feed], batches)

    job = job_class(warehouse, new_scratch_location(spark, "stream"))
    return job.catch_up(*map_concurrently(spark, create_stream, job.feeds))


def stream_campaign_exposure(
    spark: SparkSession, location: Location, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return the exposure table built from the impression stream, including late-arriving rows."""
    return _run_from_history(spark, location, CampaignExposure, batches).select(
        *SUMMARY_COLUMNS
    )


def stream_taxonomy_segments(
    spark: SparkSession, location: Location, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return the (household, segment) pairs accumulated from the membership stream."""
    return _run_from_history(spark, location, TaxonomySegments, batches)


def stream_membership_status(
    spark: SparkSession, location: Location, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return the current status of each membership, with its first and last load dates."""
    return _run_from_history(spark, location, MembershipStatus, batches)


def stream_hourly_delivery(
    spark: SparkSession, location: Location, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return impression counts and revenue per hour and campaign, deduplicating redelivered records."""
    return _run_from_history(spark, location, HourlyDelivery, batches)


def stream_conversion_match(
    spark: SparkSession, location: Location, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Join impressions to conversions on the same device within a seven-day attribution window."""
    return _run_from_history(spark, location, ConversionMatch, batches)


def stream_device_sessions(
    spark: SparkSession, location: Location, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return each device's viewing sessions, with impression and distinct campaign counts."""
    return _run_from_history(spark, location, DeviceSessions, batches)
