"""Logs and histories that grow once for each event, and lookups by email and staff user."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerlake.plans import audit, gold


def test_logging_again_adds_nothing(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    for log in (audit.sensitive_access_log, audit.data_modification_log):
        first = log(spark, sf0001, folder=folder).count()
        assert log(spark, sf0001, folder=folder).count() == first > 0


def test_holdings_by_email_show_every_address(spark, sf0001):
    held = gold.customer_holdings(spark, sf0001)
    known = gold.lookup_customers(spark, sf0001).where("customer_id is not null").first()
    asked = spark.createDataFrame([(f"  {known.lookup_email.upper()} ",), (known.lookup_email,),
                                   ("nobody@example.org",), (None,)], "customer_email string")
    rows = gold.customer_holdings_by_email(spark, sf0001, emails=asked).collect()
    mine = [r for r in rows if r.lookup_email == known.lookup_email]
    assert len(mine) == max(1, held.where(F.col("customer_id") == known.customer_id).count())
    assert [tuple(r) for r in rows if r.lookup_email != known.lookup_email] == [
        ("nobody@example.org", *[None] * 7)]
