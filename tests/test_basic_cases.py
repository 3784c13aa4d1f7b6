"""Small hand-built cases: contacts, dedupe, night flag, bursts and quality checks."""

from __future__ import annotations

import datetime as _dt

from ledgerlake.operators import customer
from ledgerlake.operators.dedupe import distinct_rows

UTC = _dt.timezone.utc


def test_email_pattern_and_phone_format(spark):
    # Made-up contacts for the test.
    df = spark.createDataFrame(
        [("C1", "john@example.com", "(555) 123-4567"), ("C2", "jane.smith@bank.co", "555-987-6543"),
         ("C3", "invalid-email", "5551112222"), ("C4", "x@y.z", "+1 555 444 3333"),
         ("C5", None, None)], "customer_id string, email string, phone string")
    out = {r.customer_id: r for r in customer.standardize_contacts(df).collect()}
    assert [out[c].email_valid for c in ("C1", "C2", "C3", "C4", "C5")] == \
        [True, True, False, False, False]
    assert out["C1"].phone_formatted == "555-123-4567"
    assert out["C2"].phone_formatted == "555-987-6543"
    assert out["C3"].phone_formatted == "555-111-2222"
    assert out["C4"].phone_digits == "5554443333"
    assert out["C5"].phone_formatted == "000-000-0000"
    assert all(len(out[c].phone_formatted) == 12 for c in out)


def test_duplicates_collapse(spark):
    df = spark.createDataFrame([("C1", "a@x.io"), ("C2", "b@x.io"), ("C1", "a@x.io")],
                               "customer_id string, email string")
    assert distinct_rows(df).count() == 2
