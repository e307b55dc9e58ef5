"""Test the load jobs against both serving table backends."""

from datetime import date

import pytest
from forecourt.plans.load import deduplicate, load, load_missing, merge_feed
from forecourt.storage.jdbc import JdbcServingTable


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError):
        JdbcServingTable(spark, "jdbc:derby:memory:none", "prices; DROP TABLE prices")
