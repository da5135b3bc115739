"""Small supplier feeds for tests. All identities, addresses and IDs are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from doorstep.functions.identities import GATEWAY_IP, ZERO_ID
from doorstep.sources import codebook
from doorstep.sources.schemas import SCHEMAS

NOON = datetime(2026, 3, 10, 12)


def write_feed(path: Path, name: str, rows) -> None:
    """Write rows (dicts, or tuples in schema order) to Parquet. Timestamps are timezone-naive."""
    declared = to_arrow_schema(SCHEMAS[name])
    schema = pa.schema(
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in declared
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    assert all(record.keys() <= set(schema.names) for record in records)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_feeds(directory: Path, **rows) -> str:
    assert rows.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        write_feed(directory / f"{name}.parquet", name, rows.get(name, []))
    return str(directory)


def make_id_graph_row(
    household: str | None,
    identity: str | None,
    id_type: str | None = "ip",
    luid: str | None = None,
) -> tuple:
    return luid, identity, id_type, household


def make_person(luid: str, **columns) -> dict:
    return {"recd_luid": luid, **columns}


def make_membership(
    identity, segment, id_type="ip", status="true", landed=date(2026, 3, 1)
) -> tuple:
    return identity, id_type, segment, status, landed


def make_impression(
    impression_id: str,
    ip: str | None = None,
    device: str | None = None,
    at: datetime = NOON,
    **columns,
) -> dict:
    """Build an impression row. By default it has its own transaction ID, campaign 'c' and no ingestion delay."""
    return {
        "unique_identifier": impression_id,
        "transaction_id": impression_id,
        "ip_address": ip,
        "device_id": device,
        "campaign_id": "c",
        "event_start_time": at,
        "event_date": at.date(),
        "loaded_at": at,
        **columns,
    }


def conversion(
    ip=None, maid=None, at=NOON, campaign="c", supplier_id="s", landed=None
) -> tuple:
    return maid, ip, campaign, supplier_id, at, landed or at or NOON


def generate_edge_case_feeds(seed: int) -> dict[str, list]:
    """Generate low-cardinality feeds with frequent ties, nulls, duplicates, shared identities and boundary values."""
    rng = random.Random(seed)
    choice = rng.choice

    def dirty_choice(values, *edge_cases):
        return choice([None, *edge_cases]) if rng.random() < 0.12 else choice(values)

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 12
        return rng.sample(rows, len(rows))

    households = [f"H{n}" for n in range(45)] + ["", "É"]
    luids = [str(n) for n in range(1, 70)]
    ips = [f"ip{n}" for n in range(30)] + [GATEWAY_IP] * 6 + ["venue"] * 6
    devices = [f"d{n}" for n in range(40)] + [ZERO_ID] * 5 + ["ip1"]
    device_types = ["aaid", "aaid", "idfa", "ctv"]
    campaigns = ["c1", "c1", "c2", "c3"]
    days = [
        date(2026, 2, 14),
        date(2026, 2, 28),
        *(date(2026, 3, d) for d in (7, 11, 12, 14, 15, 16)),
    ]
    offsets = [timedelta(minutes=m) for m in (0, 0, 30, 60, 1410)] + [
        timedelta(minutes=90, microseconds=1)
    ]

    def generate_identity() -> tuple:
        if rng.random() < 0.5:
            return dirty_choice(ips, "", " ip1"), dirty_choice(
                ["ip"], "IP", "email", ""
            )
        return dirty_choice(devices, "", "D1", 'odd,"id"\n'), dirty_choice(
            device_types, "phone", "a}b"
        )

    def generate_timestamp() -> datetime:
        return datetime.combine(choice(days), datetime.min.time()) + choice(offsets)

    def generate_consumer(luid: str) -> dict:
        record = {
            column: dirty_choice("ABCDEFG", "", "a", "Z") for column in codebook.COLUMNS
        }
        record |= {
            f.column: (
                f.yes if rng.random() < 0.2 else choice([None, "", "N", "y", "A "])
            )
            for f in codebook.ALL_FLAGS
        }
        record |= {
            column: dirty_choice(["Low", "Top"], "", "x,Travel:y")
            for column in codebook.SPEND_LEVELS
        }
        record |= {
            c: dirty_choice(
                ["0", "120", "007", "4500"], "", "n/a", "-1", "12\n", "9" * 12
            )
            for c in codebook.SPEND_ESTIMATES
        }
        return record | {
            "recd_luid": luid,
            "stat_abbr": dirty_choice(["CA", "NY", "TX"], "", "ca"),
            "persona_code": dirty_choice(["A01", "B02"], "", "a01", "Z99"),
            "person_rc_gndr_gndr_2": dirty_choice("MFU", "m"),
        }

    def generate_impression(index: int) -> dict:
        start = generate_timestamp()
        return make_impression(
            f"u{index}",
            dirty_choice(ips + ["unknown"] * 25, ""),
            dirty_choice(devices[:12] + devices[-6:] + ["unknown"] * 3, ""),
            start,
            transaction_id=dirty_choice([f"t{n}" for n in range(300)], "", "t0"),
            event_end_time=dirty_choice(
                [start + timedelta(seconds=15)], start, start - timedelta(seconds=1)
            ),
            loaded_at=start + timedelta(hours=choice([1, 1, 24, 25, 200])),
            campaign_id=dirty_choice(campaigns, ""),
            visitor_state_province=dirty_choice(["ca", "ny", "TX"], ""),
            placement_id=dirty_choice(["p1", "p2", "p3", "p9"], ""),
            platform_group=dirty_choice(["CTV", "Mobile"], ""),
            advertiser=dirty_choice(["Acme", "Bolt"]),
            visitor_dma=dirty_choice(["501", "803"]),
            site_id=dirty_choice(["s1", "s2", "s3", "s4"], ""),
            revenue=dirty_choice([0.0, 0.02, 0.5, 1.0], 25.0, -1.0),
            net_value=dirty_choice([0.0, 0.01], 2.0),
            creative_duration=dirty_choice([15, 30], 0, 999),
            max_duration=dirty_choice([30]),
        )

    def generate_conversion() -> tuple:
        conversion_time = generate_timestamp()
        return conversion(
            dirty_choice(ips, ""),
            dirty_choice(devices[:12] + [ZERO_ID] + ["unknown"] * 8, ""),
            dirty_choice([conversion_time]),
            dirty_choice(campaigns, "c9"),
            dirty_choice(["s1", "s2"], ""),
            conversion_time + timedelta(days=choice([0, 10])),
        )

    paths = [
        *(
            "Automotive",
            "Automotive > Luxury",
            "Automotive > Luxury",
            "Automotive > Luxury > Coupé",
            "automotive",
        ),
        *(
            "Travel",
            "Travel > Luxury",
            "Travel > Luxury > Sea > Yacht",
            "Travel > ",
            "Travel>Luxury",
            "",
            None,
        ),
        *(
            "Pets > A_B",
            "Pets > AxB > C",
            "Pets > A >",
            "Pets > A",
            "Pets > A > > B",
            "1 > 2 > 3 > 4 > 5 > 6",
        ),
    ]
    names = [
        "Luxury & Co",
        "luxury and co",
        "A / B",
        "A\t/\x0bB -\nC",
        "ÜBER",
        "",
        'say "hi", go',
    ]
    return {
        "id_graph_raw": add_duplicates(
            [
                (
                    dirty_choice(luids, ""),
                    *generate_identity(),
                    dirty_choice(households),
                )
                for _ in range(190)
            ]
        ),
        "second_id_graph": add_duplicates(
            [(n, *generate_identity(), dirty_choice(range(-3, 40))) for n in range(170)]
        ),
        "consumer_attributes": [
            generate_consumer(luid) for luid in luids if rng.random() < 0.9
        ],
        "impressions": add_duplicates(
            [generate_impression(index) for index in range(520)]
        ),
        "conversions": add_duplicates([generate_conversion() for _ in range(45)]),
        "taxonomy_raw": [
            (segment_id, path, dirty_choice(["About"], "", "two\nlines"))
            for segment_id, path in enumerate(paths, 5)
        ],
        "taxonomy_memberships": add_duplicates(
            [
                (
                    *generate_identity(),
                    dirty_choice(range(4, 24)),
                    dirty_choice(["true", "true\r", "false"], "TRUE", ""),
                    choice(days),
                )
                for _ in range(260)
            ]
        ),
        "viewing_segments": add_duplicates(
            [
                (
                    dirty_choice(ips),
                    dirty_choice(["5", "6", "70"], ""),
                    dirty_choice(names),
                )
                for _ in range(25)
            ]
        ),
        "device_audiences": add_duplicates(
            [(dirty_choice(devices + ips), dirty_choice(names)) for _ in range(30)]
        ),
        "persona_codes": [
            ("A01", 'Luxury "Early Birds"'),
            ("B02", " Überland, mostly\n"),
            ("007", ""),
        ],
        "placement_mapping": [
            {
                "server_placement_id": f"p{n}",
                "campaign_id": "c1",
                "placement_start_date": start,
                "placement_end_date": end,
            }
            for n, start, end in [
                (1, days[2], days[5]),
                (2, days[5], days[2]),
                (3, days[3], None),
                (4, None, None),
            ]
        ],
    }
