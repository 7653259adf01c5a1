"""Tests for reading from a database and from the Spark catalog.

The database is Derby, which ships with Spark, runs inside the test's JVM and opens no port.
"""

from datetime import datetime, timedelta

import pytest
from claimtide.reports.answers import payer_approval_rates
from claimtide.sources.schemas import SCHEMAS
from claimtide.sources.tables import catalog_tables, open_tables
from claimtide.statements import get_sql_statement
from tests.comparison import assert_matches_sql

FACT_TABLES = [
    name for name in SCHEMAS if name.startswith(("request", "authorization"))
]
SCHEMA = "id bigint, recorded timestamp_ntz, label string"
WATERMARK = datetime(2021, 1, 1)
LABELS = [None, "", "padded ", "Zoë"]
ROWS = [
    (2**40 + n, WATERMARK + timedelta(microseconds=n), LABELS[n % 4])
    for n in range(-200, 41)
]
EDGE_CASE_ROWS = [
    (None, WATERMARK + timedelta(seconds=1), "no id"),
    (1, None, "no time"),
]


def test_job_reads_tables_from_multiple_catalog_databases(spark, awkward):
    tables = open_tables(spark, awkward)
    tables.authorizations.createOrReplaceGlobalTempView("authorizations")
    tables.authorization_activities.write.saveAsTable("default.decisions")
    source = catalog_tables(
        spark, "global_temp", {"authorization_activities": "default.decisions"}
    )
    rates_df = payer_approval_rates(spark, source)
    assert_matches_sql(rates_df, awkward, get_sql_statement(payer_approval_rates))
