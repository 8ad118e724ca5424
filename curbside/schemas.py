"""Source file schemas and column types for the yellow and green taxi services."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from curbside.periods import Month

CODE_COLUMNS = ("vendorid", "ratecodeid", "pulocationid", "dolocationid")
INTEGER_COLUMNS = ("passenger_count", "payment_type")
# Charges that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)

# Valid values for each categorical column, according to the data dictionary.
DOCUMENTED_VALUES = {
    "vendorid": (1, 2),
    "ratecodeid": (1, 2, 3, 4, 5, 6),
    "payment_type": (1, 2, 3, 4, 5, 6),
    "trip_type": (1, 2),
    "store_and_fwd_flag": ("Y", "N", "TRUE", "FALSE"),
}
# Distances at or above this threshold are treated as meter errors.
IMPLAUSIBLE_MILES = 160.0

COLUMN_DESCRIPTIONS = {
    "unique_row_id": "Fingerprint that recognises a trip when it is sent again; not unique",
    "filename": "Monthly file the row was loaded from",
    "vendorid": "Code of the company that supplied the record, 1 or 2",
    "tpep_pickup_datetime": "Start of the trip",
    "tpep_dropoff_datetime": "End of the trip",
    "lpep_pickup_datetime": "Start of the trip",
    "lpep_dropoff_datetime": "End of the trip",
    "passenger_count": "Passengers, as keyed in by hand",
    "trip_distance": "Metered miles",
    "ratecodeid": "Tariff code, 1 to 6",
    "store_and_fwd_flag": "Y if the vehicle held the record back before sending it, else N",
    "pulocationid": "Pickup zone",
    "dolocationid": "Drop-off zone",
    "payment_type": "Payment code, 1 to 6; 1 is card and 2 is cash",
    "fare_amount": "Metered fare",
    "extra": "Peak and night surcharges",
    "mta_tax": "Transit tax",
    "tip_amount": "Tip; cash tips are not recorded",
    "tolls_amount": "Tolls paid on the way",
    "ehail_fee": "Fee for hailing electronically",
    "improvement_surcharge": "Flat surcharge per trip",
    "total_amount": "Amount billed",
    "trip_type": "How the vehicle was hired, 1 or 2",
    "congestion_surcharge": "Surcharge for the congestion zone",
    "key_month": "Month of the time in the row key, so that a merge reads only its own months",
    "file_checksum": "Identifies the content of the file the row was loaded from",
    "pickup_date": "Calendar day of the pickup",
}


@dataclass(frozen=True)
class ColumnTypes:
    """Data types for each category of trip column. Timestamps are always timezone-naive."""

    code: DataType
    integer: DataType
    amount: DataType
    trip_type: DataType


PUBLISHED_TYPES = ColumnTypes(
    code=LongType(), integer=LongType(), amount=DoubleType(), trip_type=LongType()
)
STRICT_TYPES = ColumnTypes(
    code=StringType(),
    integer=IntegerType(),
    amount=DoubleType(),
    trip_type=IntegerType(),
)
EXACT_TYPES = ColumnTypes(
    code=StringType(),
    integer=LongType(),
    amount=DecimalType(38, 9),
    trip_type=StringType(),
)


@dataclass(frozen=True)
class Service:
    """A taxi service's timestamp columns, column order and scheduled hour for its monthly load."""

    name: str
    pickup: str
    dropoff: str
    columns: tuple[str, ...]
    due_hour: int

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that form a trip's natural key."""
        return ("vendorid", self.pickup, self.dropoff, "pulocationid", "dolocationid")

    @property
    def table(self) -> str:
        return f"{self.name}_tripdata"

    def month_table(self, month: Month) -> str:
        return f"{self.table}_{month.year:04d}_{month.month:02d}"

    def filename(self, month: Month, extension: str = "csv") -> str:
        return f"{self.table}_{month}.{extension}"

    def month_of(self, filename: str) -> Month:
        return Month.parse(filename.removeprefix(f"{self.table}_").partition(".")[0])

    def schema(self, types: ColumnTypes) -> StructType:
        """Build the trip schema in source column order."""
        type_by_column = {
            **dict.fromkeys(CODE_COLUMNS, types.code),
            **dict.fromkeys(INTEGER_COLUMNS, types.integer),
            **dict.fromkeys(
                (*CHARGE_COLUMNS, "total_amount", "trip_distance"), types.amount
            ),
            **dict.fromkeys((self.pickup, self.dropoff), TimestampNTZType()),
            "store_and_fwd_flag": StringType(),
            "trip_type": types.trip_type,
        }
        return StructType(
            [StructField(name, type_by_column[name]) for name in self.columns]
        )


YELLOW = Service(
    name="yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    due_hour=10,
    # Column order of the published yellow taxi files.
    columns=(
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "store_and_fwd_flag",
        "pulocationid",
        "dolocationid",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
    ),
)

GREEN = Service(
    name="green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    due_hour=9,
    # Column order of the published green taxi files.
    columns=(
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "store_and_fwd_flag",
        "ratecodeid",
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
        "congestion_surcharge",
    ),
)

SERVICES = {service.name: service for service in (YELLOW, GREEN)}
