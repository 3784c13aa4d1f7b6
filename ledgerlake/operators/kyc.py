"""KYC decision from identity-check results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import first_match, flag


def kyc_decision(checks: DataFrame) -> DataFrame:
    """Score, status and tier per verification.

    ``checks``: verification_id, customer_id, document_score, face_match_score,
    liveness_score (0-100), is_sanctioned, is_pep, pep_level, has_adverse_media,
    adverse_media_severity.  A sanctions hit can never be approved outright:
    an APPROVED result becomes REVIEW_REQUIRED at TIER_1.
    """
    doc, face, live = (F.coalesce(F.col(c), F.lit(0.0)) for c in
                       ("document_score", "face_match_score", "liveness_score"))
    sanctioned = flag(F.col("is_sanctioned"))
    pep, media = flag(F.col("is_pep")), flag(F.col("has_adverse_media"))
    raw = (doc / 100 * 30 + face / 100 * 15 + live / 100 * 15
           + F.when(~sanctioned, 20).otherwise(0)
           + first_match((~pep, 10), (F.col("pep_level") == "LOW", 5), otherwise=0)
           + first_match((~media, 10), (F.col("adverse_media_severity") == "LOW", 5),
                         otherwise=0))
    score = F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw))
    out = checks.withColumn("kyc_score", score)
    s = F.col("kyc_score")
    status = first_match((s < 50, "REJECTED"), (s < 70, "REVIEW_REQUIRED"), otherwise="APPROVED")
    tier = first_match((s < 50, F.lit(None).cast("string")), (s < 70, "TIER_1"),
                       (s < 85, "TIER_2"), otherwise="TIER_3")
    out = out.withColumns({"_status": status, "_tier": tier})
    held = sanctioned & (F.col("_status") == "APPROVED")
    return out.withColumns({
        "verification_status": F.when(held, "REVIEW_REQUIRED").otherwise(F.col("_status")),
        "kyc_tier": F.when(held, "TIER_1").otherwise(F.col("_tier")),
        "biometric_verified": flag((face >= 80) & (live >= 85)),
    }).withColumn("requires_manual_review", F.col("verification_status") == "REVIEW_REQUIRED") \
      .drop("_status", "_tier")
