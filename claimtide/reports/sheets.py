"""CSV export of the consumption report, with readable headers for business users."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimtide.reports.consumption import PERIOD_END, PERIOD_START, consumption_report
from claimtide.runtime import new_scratch_folder
from claimtide.sources.tables import Source

# RFC 4180, preserving whitespace. Nulls are written as empty fields and empty strings as "".
_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def consumption_report_sheets(
    spark: SparkSession,
    source: Source,
    path: str | None = None,
    start: date | datetime = PERIOD_START,
    end: date | datetime = PERIOD_END,
    drug_codes: Sequence[str] | None = None,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Write the consumption report as spreadsheet-compatible CSV files and read them back.

    Headers are title-cased, so ``trade_name`` becomes ``Trade Name``. Files of at most
    ``rows_per_file`` rows are written to the new folder ``path`` (a scratch folder if None).
    """
    path = path or new_scratch_folder(spark, "consumption-sheets")
    report = consumption_report(spark, source, start, end, drug_codes)
    renamed = report.toDF(
        *[column.replace("_", " ").title() for column in report.columns]
    )
    renamed.write.options(**_CSV, maxRecordsPerFile=rows_per_file).csv(path)
    reader = spark.read.schema(renamed.schema).options(
        **_CSV, multiLine=True, mode="FAILFAST"
    )
    # Spark maps empty fields to nullValue and then to null, so the sentinel must not match any data.
    return reader.csv(path, nullValue=uuid4().hex)
