"""Alternative credit scoring from social profiles and posts.

Components and the score are column arithmetic; the weighted score is
computed in DECIMAL so that truncation to a whole score is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import first_match, flag, ts_lit

COMPONENTS = ["social", "employment", "education", "footprint", "network", "sentiment"]
# Component weights of the alternative score, in component order.
WEIGHTS = [0.25, 0.25, 0.15, 0.15, 0.10, 0.10]
STABLE_INDUSTRIES = ["HEALTHCARE", "EDUCATION", "GOVERNMENT", "TECHNOLOGY", "FINANCE"]
# Consumer rights listed on every adverse-action notice.
ADVERSE_ACTION_RIGHTS = ["Right to obtain a free credit report",
                         "Right to dispute inaccurate information",
                         "Right to know sources of information",
                         "Right to submit additional information"]
GAMBLING_TERMS = ["gambling", "casino"]


def profiles_from_posts(posts: DataFrame, as_of=None) -> DataFrame:
    """Profile attributes that the posts themselves reveal.

    Engagement rate = (likes + comments + shares) / views over the profile's
    posts; account age counts from its first post.  Attributes the posts do
    not carry (followers, employer, education) stay NULL.
    """
    p = posts.dropDuplicates(["post_id"])
    inter = (F.coalesce("likes", F.lit(0)) + F.coalesce("comments", F.lit(0))
             + F.coalesce("shares", F.lit(0)))
    agg = p.groupBy("profile_id", "customer_id", "platform").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.sum(inter).alias("_inter"), F.sum("views").alias("_views"),
        F.min("posted_at").alias("_first"))
    none_i, none_s = F.lit(None).cast("int"), F.lit(None).cast("string")
    return agg.select(
        "profile_id", "customer_id", "platform", "post_count",
        F.when(F.col("_views") > 0, F.col("_inter") / F.col("_views")).alias("engagement_rate"),
        F.datediff(F.to_date(ts_lit(as_of)), F.to_date("_first")).alias("account_age_days"),
        F.lit(False).alias("verification_status"), none_i.alias("follower_count"),
        none_i.alias("following_count"), none_s.alias("job_title"),
        none_i.alias("employment_duration_months"), none_s.alias("industry"),
        none_s.alias("education_level"))


def social_profile_rollup(profiles: DataFrame, scored_posts: DataFrame) -> DataFrame:
    """One row per customer: lowest-id profile, platform count and post signals.

    ``scored_posts`` carries post_sentiment columns; text scores (0-1) are
    mapped to -1..1 as 2s - 1 before averaging.
    """
    attrs = [c for c in profiles.columns if c not in ("customer_id",)]
    prof = profiles.groupBy("customer_id").agg(
        F.min_by(F.struct(*attrs), F.col("profile_id")).alias("p"),
        F.count(F.lit(1)).alias("platforms"))
    sig = scored_posts.groupBy("customer_id").agg(
        F.avg(F.lit(2.0) * F.col("sentiment_score") - F.lit(1.0)).alias("avg_sentiment"),
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("distress_count") + F.col("positive_count") > 0)
         .alias("financial_mentions"),
        F.bool_or(F.col("distress_count") > 0).alias("distress_signals"),
        F.sum("gambling_mentions").alias("gambling_mentions"))
    j = prof.join(sig, "customer_id", "left")
    return j.select("customer_id", "p.*", "platforms",
                    F.coalesce("avg_sentiment", F.lit(0.0)).alias("avg_sentiment"),
                    F.coalesce("posts", F.lit(0)).alias("posts"),
                    F.coalesce("financial_mentions", F.lit(0)).alias("financial_mentions"),
                    flag(F.col("distress_signals")).alias("distress_signals"),
                    F.coalesce("gambling_mentions", F.lit(0)).alias("gambling_mentions"))


def gambling_mentions(posts: DataFrame) -> F.Column:
    text = F.lower(F.col("post_content"))
    cond = F.lit(False)
    for t in GAMBLING_TERMS:
        cond = cond | F.coalesce(text.contains(t), F.lit(False))
    return F.when(cond, 1).otherwise(0)


def alt_credit_components(rollup: DataFrame) -> DataFrame:
    days, eng = F.col("account_age_days"), F.col("engagement_rate")
    fol, posts = F.col("follower_count"), F.col("post_count")
    # Points of each signal and the most it can give; signals without data are left out.
    signals = [
        (days, 20, first_match((days > 1825, 20), (days > 730, 15), (days > 365, 10),
                               otherwise=5)),
        (F.col("verification_status"), 20,
         F.when(flag(F.col("verification_status")), 20).otherwise(0)),
        (eng, 30, first_match((eng > 0.05, 30), (eng > 0.02, 20), (eng > 0.01, 10),
                              otherwise=5)),
        (fol, 15, first_match((fol > 1000, 15), (fol > 500, 10), (fol > 100, 5), otherwise=0)),
        (posts, 15, first_match((posts > 500, 15), (posts > 100, 10), (posts > 50, 5),
                                otherwise=0)),
    ]
    points = sum(F.when(c.isNotNull(), p).otherwise(0) for c, _, p in signals)
    most = sum(F.when(c.isNotNull(), top).otherwise(0) for c, top, _ in signals)
    social = F.when(most > 0, points * 100 / most)
    months = F.col("employment_duration_months")
    industry = F.upper(F.coalesce(F.col("industry"), F.lit("")))
    stable = F.lit(False)
    for ind in STABLE_INDUSTRIES:
        stable = stable | industry.contains(ind)
    employment = (F.when(F.col("job_title").isNotNull() & (F.length("job_title") > 0), 25)
                  .otherwise(0)
                  + first_match((months > 60, 50), (months > 36, 40), (months > 12, 30),
                                (months > 6, 15), otherwise=0)
                  + F.when(stable, 25).otherwise(10))
    edu = F.upper(F.col("education_level"))
    education = first_match((edu == "PHD", 100), (edu == "MASTERS", 85), (edu == "BACHELORS", 70),
                            (edu == "ASSOCIATES", 55), (edu == "NONE", 20), otherwise=40)
    footprint = F.least(F.lit(25) * F.col("platforms"), F.lit(100))
    ratio = F.coalesce(fol, F.lit(0)) / F.greatest(F.coalesce(F.col("following_count"),
                                                              F.lit(0)), F.lit(1))
    network = first_match((ratio > 2, 80), (ratio > 1, 60), (ratio > 0.5, 40), otherwise=20)
    sentiment = F.greatest(F.lit(0.0), F.least(F.lit(100.0),
                                               F.lit(50.0) * (F.col("avg_sentiment") + 1)))

    def known(component, *columns):
        """The component, or null when none of its columns has a value."""
        return F.when(F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull(),
                      component.cast("double"))

    return rollup.select("customer_id", social.cast("double").alias("social"),
                         known(employment, "job_title", "employment_duration_months", "industry")
                         .alias("employment"),
                         known(education, "education_level").alias("education"),
                         footprint.cast("double").alias("footprint"),
                         known(network, "follower_count", "following_count").alias("network"),
                         sentiment.alias("sentiment"),
                         "distress_signals", "gambling_mentions")


def alt_credit_score(components: DataFrame) -> DataFrame:
    """Score and tier from the weighted components.

    Components without data are left out and the others weigh more, so
    missing data counts neither for nor against a customer.
    """
    dec = "decimal(20,10)"
    zero = F.lit(0).cast(dec)
    parts = [(F.col(c).cast(dec), F.lit(str(wt)).cast(dec)) for c, wt in zip(COMPONENTS, WEIGHTS)]
    total = sum((F.when(c.isNotNull(), wt).otherwise(zero) for c, wt in parts), zero)
    w = (sum((F.coalesce(c * wt, zero) for c, wt in parts), zero) / total).cast(dec)
    raw = F.floor(F.lit(300).cast(dec) + w / F.lit(100) * F.lit(550)).cast("int")
    score = (raw - F.when(flag(F.col("distress_signals")), 50).otherwise(0)
             - F.when(F.col("gambling_mentions") > 5, 30).otherwise(0))
    score = F.greatest(F.lit(300), F.least(F.lit(850), score))
    out = components.withColumn("weighted_score", w.cast("double")) \
                    .withColumn("alt_credit_score", score)
    s = F.col("alt_credit_score")
    return out.withColumn("credit_tier", first_match((s >= 720, "PRIME"), (s >= 640, "NEAR_PRIME"),
                                                     otherwise="SUBPRIME"))


def explain_credit_score(scored: DataFrame, k: int = 5) -> DataFrame:
    comps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("name"),
                               F.col(c).alias("value")) for i, c in enumerate(COMPONENTS)])
    pos = F.slice(F.transform(F.filter(comps, lambda x: x["value"] >= 70), lambda x: x["name"]),
                  1, k)
    neg = F.slice(F.transform(F.filter(comps, lambda x: x["value"] < 50), lambda x: x["name"]),
                  1, k)
    present = F.filter(comps, lambda x: x["value"].isNotNull())
    lowest = F.array_min(F.transform(present, lambda x: F.struct(x["value"].alias("v"),
                                                                x["i"].alias("i"),
                                                                x["name"].alias("n"))))
    return scored.withColumns({"positive_factors": pos, "negative_factors": neg,
                               "primary_reason": lowest["n"]})


def adverse_action_notices(explained: DataFrame, as_of=None) -> DataFrame:
    """Notices for SUBPRIME customers, who would be refused, with the factors against them."""
    rights = F.array(*[F.lit(r) for r in ADVERSE_ACTION_RIGHTS])
    refused = (F.col("credit_tier") == "SUBPRIME") & (F.size("negative_factors") > 0)
    return explained.where(refused).select(
        "customer_id", F.lit("ADVERSE_ACTION").alias("notice_type"),
        F.to_date(ts_lit(as_of)).alias("notice_date"), F.col("alt_credit_score").alias("score"),
        F.slice("negative_factors", 1, 4).alias("reasons"), rights.alias("rights"))


# Name fragments of protected characteristics; a substring test, so
# 'engagement_rate' matches 'age' as the rule is written.
PROTECTED_TERMS = ["race", "color", "religion", "national_origin", "sex", "marital_status", "age",
                   "disability"]


def protected_attribute_check(columns: DataFrame, name_col: str = "column_name") -> DataFrame:
    name = F.lower(F.col(name_col))
    hits = F.filter(F.array(*[F.lit(t) for t in PROTECTED_TERMS]), lambda t: name.contains(t))
    return columns.withColumn("protected_terms", hits) \
                  .withColumn("is_protected", F.size("protected_terms") > 0)
