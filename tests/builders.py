"""Builders for synthetic test inputs: trip records, CSV files and data directories."""

import gzip
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from curbside.schemas import YELLOW, Service
from curbside.sources.datasets import SCHEMAS, dataset_path

DEFAULT_TRIP = {
    "vendorid": 1,
    "pickup": "2020-01-15 08:00:00",
    "dropoff": "2020-01-15 08:10:00",
    "passenger_count": 1,
    "trip_distance": 2.5,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 1,
    "dolocationid": 2,
    "payment_type": 1,
    "fare_amount": 8.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 1.0,
    "tolls_amount": 0.0,
    "ehail_fee": None,
    "improvement_surcharge": 0.3,
    "total_amount": 10.3,
    "trip_type": 1,
    "congestion_surcharge": None,
}


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_trip_records(
    *overrides: dict, service: Service = YELLOW, first_id: int = 1
) -> list[dict]:
    """Build one record per dict of ``DEFAULT_TRIP`` overrides. ``file`` sets the file's month."""
    records = []
    for record_id, override in enumerate(overrides, first_id):
        trip = {"file": "2020-01", "record_id": record_id, **DEFAULT_TRIP, **override}
        timestamps = {
            service.pickup: at(trip["pickup"]),
            service.dropoff: at(trip["dropoff"]),
        }
        records.append(
            {**trip, **timestamps, "filename": f"{service.table}_{trip['file']}.csv"}
        )
    return records


def make_csv_header(service: Service = YELLOW) -> str:
    return ",".join(service.columns)


def make_csv_line(service: Service = YELLOW, **overrides: object) -> str:
    trip = {**DEFAULT_TRIP, **overrides}
    trip |= {service.pickup: trip["pickup"], service.dropoff: trip["dropoff"]}
    return ",".join(
        "" if trip[name] is None else str(trip[name]) for name in service.columns
    )


def write_inbox_file(
    inbox: Path, filename: str, *lines: str, line_end: str = "\n"
) -> None:
    """Write ``lines`` to ``filename`` under ``inbox``, gzipped if the name ends in ``.gz``."""
    content = "".join(line + line_end for line in lines).encode()
    path = inbox / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if filename.endswith(".gz") else content)


def make_archive_rows(*files: tuple[str, Sequence[str]]) -> list[tuple]:
    """Build ``trip_csv_lines`` rows from (filename, lines) pairs.

    File IDs start at 1 and line IDs at 10.
    """
    lines = [
        (file_id, name, text)
        for file_id, (name, texts) in enumerate(files, 1)
        for text in texts
    ]
    return [(10 * position, *line) for position, line in enumerate(lines, 1)]


def make_arrow_table(dataset: str, rows: Sequence[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(DataType.fromDDL(SCHEMAS[dataset]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, dataset: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of ``dataset``."""
    return spark.createDataFrame(make_arrow_table(dataset, rows), SCHEMAS[dataset])


def trips(
    spark: SparkSession, *overrides: dict, service: Service = YELLOW
) -> DataFrame:
    return make_dataframe(
        spark, f"{service.name}_trips", make_trip_records(*overrides, service=service)
    )


def write_datasets(folder: Path, **datasets: Sequence[dict | tuple]) -> str:
    """Append one Parquet file to each named dataset in ``folder`` and return the folder path."""
    for name, rows in datasets.items():
        dataset_dir = Path(dataset_path(str(folder), name))
        dataset_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            dataset_dir / f"{len(list(dataset_dir.iterdir()))}.parquet",
        )
    return str(folder)
