"""Parse landed strings into typed values. Unlike a plain cast, only agreed formats are accepted."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.times import interval

NUMBER_PATTERN = r"\A-?\d++(\.\d++)?\z"
BOOLEAN = r"(?i)\A(true|false)\z"
LOCAL_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
TIMESTAMP_PATTERN = rf"\A({LOCAL_TIMESTAMP_PATTERN})(?:Z|{UTC_OFFSET_PATTERN})?\z"


def parse_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a staged data type, returning null on an invalid format or overflow.

    Numbers are rounded half away from zero, and timestamps are converted to UTC.
    """
    if data_type == "STRING":
        return text
    if data_type == "BOOLEAN":
        return F.when(text.rlike(BOOLEAN), F.lower(text) == "true")
    if data_type == "BIGINT":
        return parse_value(text, "DECIMAL(38,0)").try_cast(data_type)
    if data_type.startswith("DECIMAL"):
        return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))
    if data_type == "TIMESTAMP_NTZ":
        return _parse_utc_timestamp(text)
    raise ValueError(f"landed values cannot be read as {data_type}")


def _parse_utc_timestamp(text: Column) -> Column:
    local_time = F.regexp_extract(text, TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    offset = F.when(
        has_offset, F.substring(text, -6, 6).try_cast("INTERVAL HOUR TO MINUTE")
    )
    utc_time = local_time - F.coalesce(offset, interval(timedelta(0)))
    # Applying the offset can push a timestamp in year 1 or 9999 out of the supported range.
    return F.when(F.year(utc_time).between(1, 9999), utc_time)
