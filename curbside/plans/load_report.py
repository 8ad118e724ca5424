"""Load result reporting and the audit table for rejected files."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, current_timestamp, lit

from curbside.periods import Month
from curbside.sinks.leases import sole_writer
from curbside.sinks.tables import append_rows, create_table, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load: inserted row counts per table, rejected files and missing months."""

    inserted: Mapping[str, int]
    refused: DataFrame | None = None
    missing_months: Sequence[Month] = ()

    def has_refusals(self) -> bool:
        return self.refused is not None and not self.refused.isEmpty()

    def logged(self) -> Self:
        for table, row_count in self.inserted.items():
            log.info("Inserted %d rows into %s", row_count, table)
        for month in self.missing_months:
            log.warning("No file for %s", month)
        if self.refused is not None:
            for rejection in self.refused.toLocalIterator():
                log.warning("%s", describe_refusal(rejection))
        return self


def record_refusals(rejected_df: DataFrame, table: str) -> DataFrame:
    """Append rejected files to ``<table>_refusals`` and return the stored rows for this load."""
    spark = rejected_df.sparkSession
    audit_table = f"{table}_refusals"
    load_id = uuid.uuid4().hex
    audit_df = rejected_df.withColumns(
        {"load_id": lit(load_id), "refused_at": current_timestamp()}
    )
    if rejected_df.isEmpty():
        return audit_df.limit(0)
    with sole_writer(spark, audit_table):
        create_table(spark, audit_table, audit_df.schema)
        append_rows(audit_df, audit_table)
    return read_table(spark, audit_table).filter(col("load_id") == load_id)


def describe_refusal(row: Row) -> str:
    reason = f"{row.reason} in {row.bad_column}" if row.bad_column else row.reason
    summary = f"{row.bad_lines} bad line(s), first at line {row.first_bad_line}"
    return f"Refused {row.location}: {summary} ({reason})"
