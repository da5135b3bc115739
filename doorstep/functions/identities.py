"""Identity types and non-identifying placeholder values."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

IP = "ip"
DEVICE = "device"

# Targetable identity types: IP addresses, mobile advertising ids and connected TV ids.
ID_TYPES = (IP, "aaid", "idfa", "ctv")

# Placeholders: a mobile carrier's gateway IP, and the id that devices send after opting out.
GATEWAY_IP = "198.51.100.7"
ZERO_ID = "00000000-0000-0000-0000-000000000000"


def match_type(id_type_col: str) -> Column:
    """Return 'ip' for IP addresses and 'device' for all device id types."""
    return when(col(id_type_col) == IP, IP).otherwise(DEVICE)


def is_valid_identity(identity_col: str) -> Column:
    """Check that an IP address or device id is not null, empty or a placeholder."""
    return ~col(identity_col).isin("", GATEWAY_IP, ZERO_ID)


def is_valid_device_id(device_id_col: str) -> Column:
    """Check that a device id is not null, empty or the opt-out id."""
    return ~col(device_id_col).isin("", ZERO_ID)
