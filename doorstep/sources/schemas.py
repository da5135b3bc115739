"""Declared schemas for all supplier feeds. Schemas are never inferred, and undeclared columns are ignored."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from doorstep.sources import codebook


def _build_schema(column_names: str, **types: DataType) -> StructType:
    """Build a schema from whitespace-separated column names, in order. Types default to string."""
    return StructType(
        [
            StructField(name, types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


# The ad server's impression log, in source column order.
IMPRESSIONS = _build_schema(
    """
    transaction_id ad_unit_id event_start_time event_end_time ip_address device_id_prefix device_id platform_group
    placement_id server_campaign_id server_placement_id campaign_id booked_placement_id advertiser agency
    advertiser_category campaign_name placement_name product_line campaign_start_date campaign_end_date
    placement_end_date placement_start_date creative_id creative_rendition_id creative_duration net_value revenue
    visitor_city visitor_state_province visitor_postal_code visitor_dma visitor_country global_brand_id
    global_advertiser_id platform_browser_id platform_os_id platform_device_id content_provider_partner_id
    external_reseller site_id site_section_id video_asset_id time_position_class slot_index position_in_slot
    time_position ad_unit_hash unique_identifier custom_visitor_id visitor_time_zone_offset parsed_user_agent
    max_duration raw_user_agent sales_channel_type matched_audience_item purchased_order_id content_brand_id
    genre_id language_id endpoint_owner_id endpoint_id stream_type standard_environment_id standard_os_id
    standard_device_type_id content_duration ip_enabled_audience programmer_id content_channel_id
    matched_inventory_package matched_targeting_items global_slot_index event_date loaded_at
    """,
    event_start_time=TimestampType(),
    event_end_time=TimestampType(),
    campaign_start_date=DateType(),
    campaign_end_date=DateType(),
    placement_end_date=DateType(),
    placement_start_date=DateType(),
    creative_duration=IntegerType(),
    net_value=DoubleType(),
    revenue=DoubleType(),
    slot_index=IntegerType(),
    position_in_slot=IntegerType(),
    max_duration=IntegerType(),
    content_duration=IntegerType(),
    global_slot_index=IntegerType(),
    event_date=DateType(),
    loaded_at=TimestampType(),
)

SCHEMAS = {
    "id_graph_raw": _build_schema("luid identity id_type hh_id"),
    "second_id_graph": _build_schema(
        "person_id identity id_type second_hh_id",
        person_id=LongType(),
        second_hh_id=LongType(),
    ),
    "consumer_attributes": _build_schema(" ".join(codebook.COLUMNS)),
    "impressions": IMPRESSIONS,
    "conversions": _build_schema(
        "maid ip campaign_id conversion_campaign_id conversion_time loaded_at",
        conversion_time=TimestampType(),
        loaded_at=TimestampType(),
    ),
    "taxonomy_raw": _build_schema(
        "segment segment_name segment_description", segment=LongType()
    ),
    "taxonomy_memberships": _build_schema(
        "identity id_type segment active_status load_date",
        segment=LongType(),
        load_date=DateType(),
    ),
    "viewing_segments": _build_schema("ip_address segment_id segment_name"),
    "device_audiences": _build_schema("device_id audience_name"),
    "persona_codes": _build_schema("persona_code persona_name"),
    "placement_mapping": _build_schema(
        """
        server_placement_id server_campaign_id campaign_id booked_placement_id advertiser agency
        advertiser_category campaign_name placement_name product_line campaign_start_date campaign_end_date
        placement_end_date placement_start_date
        """,
        campaign_start_date=DateType(),
        campaign_end_date=DateType(),
        placement_end_date=DateType(),
        placement_start_date=DateType(),
    ),
}

# Maps each incrementally delivered feed to the column that records when a row was loaded.
ARRIVAL_COLUMNS = {
    "impressions": "loaded_at",
    "conversions": "loaded_at",
    "taxonomy_memberships": "load_date",
}
