"""Schemas of the input datasets.

Columns are listed in file order because CSV fields are mapped by position. The source systems do
no validation: any value may be null, keys may be duplicated, and times and dates arrive as strings.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RENTALS = _build_schema(
    rental_id=_TEXT,
    user_id=_TEXT,
    vehicle_id=_TEXT,
    rental_start_time=_TEXT,
    rental_end_time=_TEXT,
    pickup_location=_BIGINT,
    dropoff_location=_BIGINT,
    total_amount=_DOUBLE,
)

VEHICLES = _build_schema(
    active=_INT,
    vehicle_license_number=_TEXT,
    registration_name=_TEXT,
    license_type=_TEXT,
    expiration_date=_TEXT,
    permit_license_number=_TEXT,
    certification_date=_TEXT,
    vehicle_year=_INT,
    base_telephone_number=_TEXT,
    base_address=_TEXT,
    vehicle_id=_TEXT,
    last_update_timestamp=_TEXT,
    brand=_TEXT,
    vehicle_type=_TEXT,
)

LOCATIONS = _build_schema(
    location_id=_BIGINT,
    location_name=_TEXT,
    address=_TEXT,
    city=_TEXT,
    state=_TEXT,
    zip_code=_INT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
)

USERS = _build_schema(
    user_id=_TEXT,
    first_name=_TEXT,
    last_name=_TEXT,
    email=_TEXT,
    phone_number=_TEXT,
    driver_license_number=_TEXT,
    driver_license_expiry=_TEXT,
    creation_date=_TEXT,
    is_active=_INT,
)

# Incremental rental records received after the log: inserts, resends and full-record corrections.
DELIVERIES = StructType(
    [*_build_schema(delivery_id=_BIGINT, delivered_at=TimestampType()), *RENTALS]
)

# Raw text of uploaded CSV files, one row per line. Line 1 of each file is its header.
UPLOAD_LINES = _build_schema(
    line_id=_BIGINT, dataset=_TEXT, file_name=_TEXT, line_no=_BIGINT, line_text=_TEXT
)

# The four datasets required for a warehouse refresh.
DATASETS = {
    "rental_transactions": RENTALS,
    "vehicles": VEHICLES,
    "locations": LOCATIONS,
    "users": USERS,
}
