"""Tests for packing string columns in wide rows. The control characters and invalid UTF-8 are synthetic test data."""

import re

from doorstep.operators.packing import (
    PACKED_COLUMN,
    pack_string_columns,
    unpack_string_columns,
)


def test_round_trip_preserves_bytes_of_packable_and_unpackable_strings(frame):
    packable = [None, b"", b" a ", "\u00e9\n".encode()]
    unpackable = [b"\x1f", b"\x1e", b"a\x1fb", b"\xc3", b"\xa9"]
    pairs = [(a, b) for a in packable + unpackable for b in packable + unpackable]
    input_rows = [(n, *pair) for n, pair in enumerate(pairs)]
    input_df = frame("n int, a binary, b binary", *input_rows).selectExpr(
        "n", "string(a) AS a", "string(b) AS `b-2`"
    )
    packed_df = pack_string_columns(input_df, ["a", "b-2"])
    assert (
        packed_df.filter(
            f"{PACKED_COLUMN} IS NOT NULL AND a IS NULL AND `b-2` IS NULL"
        ).count()
        == len(packable) ** 2
    )
    restored_df = unpack_string_columns(packed_df.repartition(2), ["a", "b-2"])
    assert restored_df.dtypes == input_df.dtypes
    assert (
        sorted(restored_df.selectExpr("n", "binary(a)", "binary(`b-2`)").collect())
        == input_rows
    )
