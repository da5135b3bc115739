import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from doorstep.llm import parcels
from doorstep.llm.parcels import ShufflePlan
from tests.comparing import collect_sorted_rows


def collect_record_destinations(
    spark, shuffle_plan: ShufflePlan, keys: np.ndarray, senders: int
) -> list[tuple[int, int]]:
    """Run the shuffle and return (record index, destination key) pairs."""

    def unpack_with_key(rows: pa.Table) -> pa.Table:
        records = parcels.unpack(rows)
        return records.append_column("key", pa.repeat(rows["key"][0], records.num_rows))

    records = pa.table({"doc_id": np.arange(len(keys)), "key": keys})
    map_outputs = [
        shuffle_plan.send(pa.table(batch))
        for batch in records.to_batches(len(keys) // senders)
    ]
    assert max(map(len, map_outputs)) <= shuffle_plan.fan_out
    shuffled = shuffle_plan.deliver(
        spark.createDataFrame(pa.concat_tables(map_outputs))
    )
    return collect_sorted_rows(
        shuffled.applyInArrow(unpack_with_key, "doc_id long, key long")
    )


def test_pack_groups_records_by_key_and_preserves_order():
    packed = parcels.pack(pa.table({"value": list("abcde")}), np.array([7, 2, 7, 7, 2]))
    assert packed.select(["key", "size"]).to_pydict() == {"key": [2, 7], "size": [2, 3]}
    assert parcels.unpack(packed)["value"].to_pylist() == list("beacd")


@pytest.mark.parametrize("fan_out", [3, 8, 50])
def test_records_reach_destination_for_any_number_of_shuffle_stages(spark, fan_out):
    keys = np.random.default_rng(1).integers(0, 50, 1000)
    assert collect_record_destinations(
        spark, ShufflePlan(50, fan_out), keys, senders=5
    ) == list(enumerate(keys))


def test_combining_at_each_shuffle_stage_limits_hot_key_skew(spark):
    def forward_min_doc_id(records: pa.Table) -> pa.Table:
        is_min = pc.equal(records["doc_id"], pc.min(records["doc_id"]))
        return pa.table(
            {
                "doc_id": records["doc_id"],
                "key": pc.if_else(is_min, records["key"], None),
            }
        )

    destinations = dict(
        collect_record_destinations(
            spark,
            ShufflePlan(100, 10, forward_min_doc_id),
            np.full(400, 37),
            senders=200,
        )
    )
    assert len(destinations) == 400 and destinations[0] == 37
    assert np.bincount(list(destinations.values())).max() < 60
