"""Landing job for the feeds delivered to a location."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.environment import Location
from doorstep.operators.frames import union_tagged
from doorstep.plans.tables import SPECS, get_source_feeds
from doorstep.plans.warehouse import Warehouse
from doorstep.sources.landing import land
from doorstep.sources.reader import LANDED_PARTITIONS
from doorstep.storage.scratch import new_scratch_location
