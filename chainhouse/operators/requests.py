"""Build single-row request DataFrames for operators that process requests in batches.

Batch operators skip invalid rows. These builders serve interactive callers, so they raise on invalid input instead.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainhouse import schemas
from chainhouse.operators.blocks import DEFAULT_DATE_ROWS, MAX_DATE_ROWS, MIN_DATE_ROWS
from chainhouse.operators.gas import CUSTOM_TIMEFRAME, DEFAULT_TIMEFRAME, TIMEFRAMES


def build_date_request(
    spark: SparkSession,
    start: date,
    end: date | None = None,
    max_rows: int = DEFAULT_DATE_ROWS,
) -> DataFrame:
    """Build a request for the latest blocks on a local date or in an inclusive date range."""
    if end is not None and end < start:
        raise ValueError("The last day must not be before the first")
    if not MIN_DATE_ROWS <= max_rows <= MAX_DATE_ROWS:
        raise ValueError(
            f"max_rows must be between {MIN_DATE_ROWS} and {MAX_DATE_ROWS}, got {max_rows}"
        )
    return _build_request(
        spark, schemas.DATE_REQUESTS, start_date=start, end_date=end, max_rows=max_rows
    )


def build_preset_gas_request(
    spark: SparkSession, timeframe: str = DEFAULT_TIMEFRAME, now: datetime | None = None
) -> DataFrame:
    """Build a gas price request for a preset timeframe ending at `now`, which defaults to the current time."""
    if timeframe not in TIMEFRAMES:
        raise ValueError(f"The timeframe must be one of: {', '.join(TIMEFRAMES)}")
    return _build_request(
        spark,
        schemas.GAS_REQUESTS,
        timeframe=timeframe,
        asked_at=_ensure_timezone(now or datetime.now(UTC)),
    )


def build_custom_gas_request(
    spark: SparkSession, start: datetime, end: datetime
) -> DataFrame:
    """Build a gas price request for a custom time range. Naive datetimes are treated as UTC."""
    start = _ensure_timezone(start)
    end = _ensure_timezone(end)
    if end <= start:
        raise ValueError("A custom range must end after it starts")
    return _build_request(
        spark,
        schemas.GAS_REQUESTS,
        timeframe=CUSTOM_TIMEFRAME,
        custom_start=start,
        custom_end=end,
    )


def _ensure_timezone(dt: datetime) -> datetime:
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def _build_request(
    spark: SparkSession, schema: StructType, **values: object
) -> DataFrame:
    values["request_id"] = 1
    columns = [
        F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return spark.range(1, numPartitions=1).select(*columns)
