"""Data-subject request jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import history, privacy
from ledgerlake.plans.common import Layers, SubjectLayers
from ledgerlake.streaming import scoring


def export_customer_data(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Everything held about access and portability subjects, as JSON records."""
    requests = Layers(spark, source_dir, as_of).bronze.privacy_requests
    subj = privacy.subjects(requests, "ACCESS", "PORTABILITY")
    layers = SubjectLayers(spark, source_dir, subj, as_of)
    # Surrogate keys are numbered over the whole dimension, so it is built in full.
    dim_c = history.scd2_customer(layers.bronze.customers).where("is_current")
    dim_a = history.scd2_account(layers.bronze.accounts).where("is_current")
    return privacy.export_customer_data(subj, [
        ("personal", "dim_customer", dim_c),
        ("accounts", "dim_account", dim_a),
        ("transactions", "silver_transactions", layers.transactions),
        ("loans", "silver_loans", layers.loans),
        ("cards", "silver_credit_cards", layers.cards),
    ])


def _erasure_layers(spark: SparkSession, source_dir: str, as_of=None) -> SubjectLayers:
    requests = Layers(spark, source_dir, as_of).bronze.privacy_requests
    return SubjectLayers(spark, source_dir, privacy.subjects(requests, "ERASURE"), as_of)


def _holds(layers: Layers) -> DataFrame:
    # Scoring needs every row of a subject (their own velocity), which the
    # restriction keeps: it selects by customer, not by time.
    txns = layers.bronze.bank_transactions.join(
        privacy.subjects(layers.bronze.privacy_requests, "ERASURE"), "customer_id", "left_semi")
    scored = scoring.score_batch(txns)
    return privacy.legal_holds(layers.bronze.privacy_requests, layers.loans, scored,
                               layers.as_of)


def legal_holds(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Whether an open loan or a recent high fraud alert blocks each erasure."""
    return _holds(_erasure_layers(spark, source_dir, as_of))


def anonymize_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Log of open erasure requests carried out (or held) against the customer history."""
    layers = _erasure_layers(spark, source_dir, as_of)
    dim_c = history.scd2_customer(layers.table("customers"))
    return privacy.anonymize_customers(layers.bronze.privacy_requests, dim_c, _holds(layers),
                                       as_of)


def anonymized_customer_dimension(spark: SparkSession, source_dir: str,
                                  as_of=None) -> DataFrame:
    """The customer history after erasure of every unheld open request."""
    layers = _erasure_layers(spark, source_dir, as_of)
    dim_c = history.scd2_customer(layers.bronze.customers)
    log = privacy.anonymize_customers(layers.bronze.privacy_requests,
                                      history.scd2_customer(layers.table("customers")),
                                      _holds(layers), as_of)
    erase = log.where("method = 'ANONYMIZED'").select("customer_id")
    return privacy.anonymize_dimension(dim_c, erase, as_of)


def gdpr_open_requests(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Open requests by deadline with days left, overdue flag and priority."""
    return privacy.gdpr_open_requests(Layers(spark, source_dir, as_of).bronze.privacy_requests,
                                      as_of)


def gdpr_compliance_stats(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Request totals, outcomes, overdue counts and timing by request type."""
    return privacy.gdpr_compliance_stats(
        Layers(spark, source_dir, as_of).bronze.privacy_requests, as_of)


def erasure_worklist(spark: SparkSession, source_dir: str, as_of=None, status: str | None = None,
                     overdue_only: bool = False) -> DataFrame:
    """Erasure requests newest first, optionally by status or overdue only."""
    return privacy.erasure_worklist(Layers(spark, source_dir, as_of).bronze.privacy_requests,
                                    as_of, status, overdue_only)


def erasure_sla(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Erasure service level: outcomes, days taken and 30-day share."""
    return privacy.erasure_sla(Layers(spark, source_dir, as_of).bronze.privacy_requests)


def subject_footprint(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Customer and account versions and transactions held per erasure subject."""
    layers = _erasure_layers(spark, source_dir, as_of)
    return privacy.subject_footprint(layers.bronze.privacy_requests,
                                     history.scd2_customer(layers.table("customers")),
                                     history.scd2_account(layers.table("accounts")),
                                     layers.transactions_lean)


def restrict_processing(spark: SparkSession, source_dir: str, as_of=None,
                        purpose: str = "ANALYTICS") -> DataFrame:
    """Silver customers a processing purpose may use."""
    layers = Layers(spark, source_dir, as_of)
    allowed = privacy.restrict_processing(layers.customers, layers.bronze.privacy_requests,
                                          purpose)
    return allowed.select("customer_id", "full_name", "email", "customer_segment",
                          "marketing_opt_in")
