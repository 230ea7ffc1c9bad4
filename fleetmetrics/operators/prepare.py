"""Prepare raw rentals: parse timestamps and derive the rental duration and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetmetrics.functions.evaluation import optimizer_barrier
from fleetmetrics.functions.times import parse_time, to_hours, utc_date

START = "rental_start_time"
END = "rental_end_time"


def duration_seconds() -> Column:
    """Return end minus start for a prepared rental, truncating both to whole seconds first."""
    return F.unix_seconds(END) - F.unix_seconds(START)


def parse_rental_times(rentals: DataFrame) -> DataFrame:
    """Parse start and end as timestamps (null if malformed), skipping already parsed columns."""
    string_columns = [
        name for name in (START, END) if rentals.schema[name].dataType == StringType()
    ]
    return rentals.withColumns({name: parse_time(name) for name in string_columns})


def with_rental_duration(rentals: DataFrame) -> DataFrame:
    """Add ``rental_duration_hours`` to rentals with parsed times. It may be negative or null."""
    return rentals.withColumn("rental_duration_hours", to_hours(duration_seconds()))


def with_rental_date(rentals: DataFrame) -> DataFrame:
    """Add ``rental_date``, the UTC start date. Multi-day rentals count entirely on that date."""
    return rentals.withColumn("rental_date", utc_date(START))


def prepare_rentals(rentals: DataFrame) -> DataFrame:
    """Return all rentals with parsed times, duration and date. Spark prunes unused columns."""
    return with_rental_date(with_rental_duration(parse_rental_times(rentals)))


def dated_rentals(rentals: DataFrame) -> DataFrame:
    """Return prepared rentals with a valid start timestamp."""
    return _prepare_for_filter(rentals, START).filter(F.col(START).isNotNull())


def valid_rentals(rentals: DataFrame) -> DataFrame:
    """Return prepared rentals with a non-negative duration. The marts do not apply this filter."""
    return _prepare_for_filter(rentals, START, END).filter(duration_seconds() >= 0)


def billed_rentals(rentals: DataFrame) -> DataFrame:
    """Return prepared rentals with an amount and a positive duration, as hourly rates require."""
    return valid_rentals(filter_not_null(rentals, "total_amount")).filter(
        duration_seconds() > 0
    )


def rental_intervals(rentals: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys``, ``start`` and ``end`` (epoch seconds) for rentals with a positive duration.

    Rentals with a null in any of ``keys`` are excluded.
    """
    return (
        valid_rentals(filter_not_null(rentals, *keys))
        .select(
            *keys,
            F.unix_seconds(START).alias("start"),
            F.unix_seconds(END).alias("end")
        )
        .filter(F.col("end") > F.col("start"))
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def _prepare_for_filter(rentals: DataFrame, *filter_columns: str) -> DataFrame:
    parsed = parse_rental_times(rentals)
    for name in filter_columns:
        parsed = parsed.withColumn(name, optimizer_barrier(name))
    return with_rental_date(with_rental_duration(parsed))
