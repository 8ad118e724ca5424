"""Surrogate keys. Trips have no source id, so loads identify them by a hash of their fields.

Both keys hash a few fields cast to strings, concatenated without a separator and with nulls as
empty strings. This matches the keys in existing trip tables but allows collisions, such as zones
1, 23 and 12, 3. Pass a ``separator`` where that compatibility is not needed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    lower,
    md5,
    unhex,
    when,
    xxhash64,
)

from curbside.functions.text import plain_decimal
from curbside.functions.times import within
from curbside.periods import Period
from curbside.schemas import Service

KEY_COL = "unique_row_id"


def long_key(service: Service, separator: str = "") -> Column:
    """Return the hex MD5 of vendor, pickup and drop-off times, both zones, fare and distance."""
    identity_cols = [col(name).cast("string") for name in service.identity]
    return md5(concat_ws(separator, *identity_cols, *_formatted_amounts()))


def short_key(service: Service, separator: str = "") -> Column:
    """Return the 16-byte MD5 of vendor, both wall-clock times with a UTC suffix, and both zones.

    A trip resubmitted with a different fare keeps its short key but gets a new long key.
    """
    vendor, pickup, dropoff, *zones = [
        col(name).cast("string") for name in service.identity
    ]
    timestamps = [concat(ts, lit("+00")) for ts in (pickup, dropoff)]
    return unhex(md5(concat_ws(separator, vendor, *timestamps, *zones)))


def short_key_parts(service: Service) -> dict[str, Column]:
    """Return columns that all match (null-safe) if and only if two rows share a short key.

    Grouping by them avoids formatting and hashing every record's timestamps. Vendor and zones must
    be integers: once concatenated, they can be ambiguous with each other but not with a timestamp.
    """
    pickup = col(service.pickup)
    dropoff = col(service.dropoff)
    vendor = col("vendorid")
    both_times_null = key_time(service).isNull()
    return {
        "key_first_time": key_time(service),
        "key_second_time": when(pickup.isNotNull(), dropoff),
        "key_head": when(~both_times_null, vendor),
        "key_tail": concat_ws(
            "", when(both_times_null, vendor), "pulocationid", "dolocationid"
        ),
    }


def long_key_parts(service: Service) -> dict[str, Column]:
    """Return the equivalent of :func:`short_key_parts` for the long key."""
    parts = short_key_parts(service)
    return {
        **parts,
        "key_tail": concat_ws("", parts["key_tail"], *_formatted_amounts()),
    }


def key_hex(key: Column) -> Column:
    """Encode a binary key as lowercase hex."""
    return lower(F.hex(key))


def key_time(service: Service) -> Column:
    """Return the timestamp shared by all records with the same key.

    This falls back to the drop-off time, because a record with only a drop-off time hashes the
    same as one that has only a pickup time of the same value.
    """
    return coalesce(service.pickup, service.dropoff)


def key_time_within(service: Service, period: Period) -> Column:
    """Check whether :func:`key_time` is in ``period``. Supports Parquet predicate pushdown."""
    return key_time_predicate(service, lambda ts: within(ts, period))


def key_time_predicate(
    service: Service, predicate: Callable[[Column], Column]
) -> Column:
    """Express a ``predicate`` on :func:`key_time` over the source columns to allow pushdown."""
    pickup = col(service.pickup)
    dropoff = col(service.dropoff)
    return predicate(pickup) | (pickup.isNull() & predicate(dropoff))


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash of ``columns``. Unlike plain ``xxhash64``, null positions affect it."""
    return xxhash64(*columns, *[isnull(name) for name in columns])


def _formatted_amounts() -> list[Column]:
    return [plain_decimal(col(name)) for name in ("fare_amount", "trip_distance")]
