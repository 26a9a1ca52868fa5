"""Column expressions for UTC clock units, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

HOUR = 3600
MINUTE = 60


def clock_unit(time: Column, seconds: int) -> Column:
    """Number of the UTC hour, minute or other unit of ``seconds`` that holds ``time``, from 1970 on."""
    since = F.unix_seconds(time)
    return ((since - F.pmod(since, F.lit(seconds))) / seconds).cast("bigint")


def unit_start(unit: Column, seconds: int) -> Column:
    """When the unit with that number starts."""
    return F.timestamp_seconds(unit * seconds)


def utc_instant(df: DataFrame, name: str) -> Column:
    """Column ``name`` as an instant; times stored without a zone are UTC, whatever the session's zone is."""
    if df.schema[name].dataType == TimestampNTZType():
        return F.concat(F.col(name).cast("string"), F.lit("Z")).cast("timestamp")
    return F.col(name)
