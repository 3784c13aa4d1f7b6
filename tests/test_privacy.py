"""Privacy jobs: restricting to subjects early gives the same rows as filtering late."""

from __future__ import annotations
from ledgerlake.plans import gold
from ledgerlake.plans.common import Layers
from tests.compare import assert_same_rows


def test_financial_summary_equals_full_customer_360(spark, sf001):
    ids = Layers(spark, sf001).bronze.privacy_requests.select("customer_id")
    full = gold.customer_360(spark, sf001).join(ids.distinct(), "customer_id", "left_semi")
    got = gold.customer_financial_summary(spark, sf001)
    assert_same_rows(got.toPandas(), full.select(*got.columns).toPandas())
