"""Synthetic test data. All names, addresses, licences and malformed lines are fictional."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetmetrics.schemas import DATASETS
from fleetmetrics.sources.raw_inputs import RAW_PATHS
from fleetmetrics.sources.tables import SCHEMAS

# r2 crosses midnight, r3 ends before it starts, r4 has an invalid timestamp and unmatched keys, r5
# has an invalid amount, r6 has null keys and r7 is duplicated. Locations 1 and 3 share a name.
SAMPLE_CSV_LINES = {
    "rental_transactions": [
        "r1,u1,v1,2024-01-01 08:00:00,2024-01-01 10:30:00,1,2,100.00",
        "r2,u1,v1,2024-01-01 23:00:00,2024-01-02 01:00:00,1,1,50.00",
        "r3,u2,v2,2024-01-02 09:00:00,2024-01-02 08:00:00,2,1,150.00",
        "r4,u2,v9,not-a-time,2024-01-03 12:00:00,9,1,40.00",
        "r5,u9,v3,2024-01-02 10:00:00,2024-01-02 14:00:00,1,2,abc",
        "r6,,,2024-04-01 00:00:00,,,1,10.00",
        "r7,u1,v2,2024-04-01 06:00:00,2024-04-01 06:15:00,3,3,20.00",
        "r7,u1,v2,2024-04-01 06:00:00,2024-04-01 06:15:00,3,3,20.00",
    ],
    "vehicles": [
        '1,L1,Fleet A,hire,2026-01-01,P1,2023-01-01,2020,555-0101,"1 Depot Rd, Unit 2",v1,,A,sedan',
        "1,L2,Fleet A,hire,2026-01-01,P2,2023-01-01,2022,555-0101,1 Depot Rd,v2,,B,hybrid",
        "0,L3,Fleet B,hire,2023-06-01,P3,2021-01-01,2015,555-0102,2 Yard St,v3,,A,sedan",
        "1,L4,Fleet B,hire,2026-01-01,P4,2023-01-01,2021,555-0102,2 Yard St,v4,,C,van",
    ],
    "locations": [
        "1,Airport,1 Runway Rd,Northtown,NS,02134,42.0,-71.0",
        "2,Harbour,2 Quay St,Northtown,NS,02135,42.1,-71.1",
        "3,Airport,3 Sky Ave,Southville,SS,30301,33.0,-84.0",
        "4,Station,4 Rail Way,Southville,SS,30302-1234,33.1,-84.1",
    ],
    "users": [
        "u1,Ari,One,u1@example.com,555-0111,D1,2027-01-01,2023-01-01,1",
        "u2,Bo,Two,u2@example.com,555-0112,D2,2023-01-01,2022-01-01,0",
        "u3,Cy,Three,u3@example.com,555-0113,D3,2027-01-01,2023-06-01,1",
    ],
}


def write_raw_files(root: Path, lines_by_dataset: dict[str, list[str]]) -> Path:
    """Write each dataset's lines as a CSV file with a header to its raw path under `root`."""
    for name, lines in lines_by_dataset.items():
        path = root / RAW_PATHS[name]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "\n".join([",".join(DATASETS[name].names), *lines, ""]), encoding="utf-8"
        )
    return root


def to_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Convert records to an Arrow table with the named table's schema; missing columns are null."""
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, records))


def write_parquet_file(table_dir: Path, table_name: str, records: list[dict]) -> None:
    """Write the records as a new Parquet part file in `table_dir`."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, records),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table as two Parquet part files. Tables not provided are written empty."""
    for name in SCHEMAS:
        for part_index in (0, 1):
            write_parquet_file(
                data_dir / f"{name}.parquet", name, tables.get(name, [])[part_index::2]
            )
    return str(data_dir)


def make_rental(start=None, end=None, amount=None, **columns) -> dict:
    times = {
        "rental_start_time": start and str(start),
        "rental_end_time": end and str(end),
    }
    return {**times, "total_amount": amount, **columns}


def make_delivery(
    delivery_id: int, day_offset: int, rental_id: str | None, amount=None, **columns
) -> dict:
    delivered_at = datetime(2025, 1, 1, 2, tzinfo=timezone.utc) + timedelta(
        days=day_offset
    )
    record = make_rental(amount=amount, rental_id=rental_id, **columns)
    return {"delivery_id": delivery_id, "delivered_at": delivered_at, **record}


def null_tables() -> dict[str, list[dict]]:
    deliveries = [make_delivery(1, 0, None), make_delivery(2, 0, None)]
    return {**{name: [{}, {}] for name in DATASETS}, "rental_deliveries": deliveries}


def messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random dirty tables, using low-cardinality values to force duplicates and ties."""
    rng = random.Random(seed)
    edge_case_strings = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "é",
        "😀",
        "￿",
        'say "hi", \\',
        "two\nlines",
    ]

    def pick_skewed_key(values: list):
        return values[0] if rng.random() < 1 / 3 else rng.choice([*values, None])

    def make_ids(prefix: str, start: int, stop: int) -> list[str]:
        return [
            *[f"{prefix}{n}" for n in range(start, stop)],
            f"{prefix}{start} ",
            "",
            "#1",
        ]

    def generate_timestamp() -> datetime:
        base_date = datetime(2023, 12, 29) + timedelta(
            days=rng.choice([0, 0, 0, 95, 200, -19724])
        )
        return base_date + timedelta(
            hours=6 * rng.randrange(24), seconds=rng.choice([0, 0, 0, 1])
        )

    def format_dirty_timestamp(ts: datetime) -> str | None:
        variants = [
            f"{ts:%Y-%m-%d}",
            f" {ts:%Y-%m-%dT%H:%M}  ",
            f"{ts}.{rng.choice(['1', '900', '999999'])}",
            f"{ts:%Y-%m-%dT%H:%M:%S}Z",
            f"{ts + timedelta(hours=5, minutes=30)}+05:30",
            f"{ts - timedelta(hours=8)}.5-08:00",
            rng.choice(
                [
                    None,
                    "",
                    "now",
                    "31/01/2024 08:00",
                    "2024-02-30",
                    "2024-01-01 25:00:00",
                ]
            ),
        ]
        return str(ts) if rng.random() < 0.5 else rng.choice(variants)

    def generate_rental() -> dict:
        start = generate_timestamp()
        end = start + timedelta(
            hours=rng.choice([-6, 0, 0, 6, 6, 12, 24, 54, 24 * 300])
        )
        return make_rental(
            format_dirty_timestamp(start),
            format_dirty_timestamp(end),
            rng.choice([None, 0.0, -25.0, 25.0, 50.0, 0.125, 12345.5]),
            rental_id=pick_skewed_key([*make_ids("r", 0, 150), *[None] * 10]),
            user_id=pick_skewed_key(make_ids("u", 0, 40)),
            vehicle_id=pick_skewed_key(make_ids("v", 0, 40)),
            pickup_location=pick_skewed_key([1, 2, 3, 4, 5, -6, 2**40]),
            dropoff_location=pick_skewed_key([2, 1, 3, 7, 8]),
        )

    def generate_dimension_row(table_name: str, **columns) -> dict:
        string_columns = [
            field.name
            for field in SCHEMAS[table_name]
            if field.dataType.typeName() == "string"
        ]
        return {
            **{name: rng.choice(edge_case_strings) for name in string_columns},
            **columns,
        }

    def generate_vehicle() -> dict:
        return generate_dimension_row(
            "vehicles",
            vehicle_id=pick_skewed_key(make_ids("v", 5, 45)),
            vehicle_type=rng.choice(["sedan", "hybrid", "Hybrid", "sedan ", "", None]),
            active=rng.choice([0, 1, None]),
            last_update_timestamp=format_dirty_timestamp(generate_timestamp()),
            expiration_date=format_dirty_timestamp(generate_timestamp()),
        )

    def generate_location() -> dict:
        return generate_dimension_row(
            "locations",
            location_id=pick_skewed_key([1, 2, 3, 4, 7, 9, 2**40]),
            state=rng.choice(["North", "South", "", None]),
            city=rng.choice(["Port", "Hill", "hill", None]),
            latitude=rng.choice([None, 10.5, -45.25, 90.0, 400.0]),
            longitude=rng.choice([None, 20.0, -179.5, 3.75]),
        )

    def generate_user() -> dict:
        def generate_shared_identifier() -> str | None:
            value = rng.choice(["{}", " {} ", "É{}", "é{}"]).format(
                f"k{rng.randrange(25)}"
            )
            return rng.choice(
                [value, value.replace("k", "K"), rng.choice([None, "", " "])]
            )

        return generate_dimension_row(
            "users",
            user_id=rng.choice([*make_ids("u", 5, 60), None]),
            email=generate_shared_identifier(),
            driver_license_number=generate_shared_identifier(),
            driver_license_expiry=format_dirty_timestamp(generate_timestamp()),
            is_active=rng.choice([0, 1, None]),
        )

    def generate_upload_line(line_id: int) -> dict:
        dataset = rng.choice([*DATASETS, "invoices"])
        field_values = [
            "",
            '""',
            "007",
            "+3",
            "-2",
            '"4"',
            "7.0",
            " 8",
            "1e3",
            "5d",
            "abc",
            '"1,204.50"',
        ]
        field_values += [
            "99999999999",
            "9" * 20,
            '"a \\"b\\", c"',
            " é ",
            "back\\slash",
            "#",
        ]
        num_fields = len(DATASETS.get(dataset, "abc")) + rng.choice(
            [0, 0, 0, 0, -3, -1, 1, 2]
        )
        text = ",".join(
            rng.choice(field_values[: rng.choice([6, len(field_values)])])
            for _ in range(num_fields)
        )
        return {
            "line_id": line_id,
            "dataset": dataset,
            "file_name": f"{dataset}.csv",
            "line_no": rng.randrange(1, 30),
            "line_text": rng.choice([*[text] * 12, "", "  "]),
        }

    def generate_with_duplicates(record_factory, count: int) -> list[dict]:
        records = [record_factory() for _ in range(count)]
        return records + rng.choices(records, k=count // 5)

    return {
        "rental_transactions": generate_with_duplicates(generate_rental, 400),
        "vehicles": generate_with_duplicates(generate_vehicle, 60),
        "locations": generate_with_duplicates(generate_location, 14),
        "users": generate_with_duplicates(generate_user, 60),
        "rental_deliveries": [
            {**make_delivery(delivery_id, rng.randrange(4), None), **record}
            for delivery_id, record in enumerate(
                generate_with_duplicates(generate_rental, 150)
            )
        ],
        "upload_lines": [generate_upload_line(line_id) for line_id in range(600)],
    }
