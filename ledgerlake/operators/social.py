"""Financial sentiment of social posts by phrase counting.

Phrases are matched as lower-case substrings of the lower-cased text, each
phrase at most once; all matching runs as JVM higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import first_match

# Phrases signalling financial distress, in list order.
DISTRESS_PHRASES = ["bankrupt", "foreclosure", "eviction", "repo", "garnish", "collections",
                    "default", "broke", "cant pay", "struggling", "unemployment", "laid off",
                    "job loss", "debt"]
# Phrases signalling financial progress, in list order.
POSITIVE_PHRASES = ["promoted", "raise", "bonus", "new job", "career growth", "investment",
                    "savings", "financial freedom", "retirement"]


def _found(text: F.Column, phrases: list[str]) -> F.Column:
    arr = F.array(*[F.lit(p) for p in phrases])
    return F.filter(arr, lambda p: F.coalesce(F.instr(text, p) > 0, F.lit(False)))


def unique_posts(posts: DataFrame) -> DataFrame:
    return posts.dropDuplicates(["post_id"])


def _blank(text: F.Column) -> F.Column:
    return text.isNull() | (F.length(F.trim(text)) == 0)


def post_sentiment(posts: DataFrame) -> DataFrame:
    text = F.lower(F.col("post_content"))
    p = unique_posts(posts).select(
        "post_id", "customer_id",
        F.when(_blank(F.col("post_content")), 0)
         .otherwise(F.size(_found(text, DISTRESS_PHRASES))).cast("int").alias("distress_count"),
        F.when(_blank(F.col("post_content")), 0)
         .otherwise(F.size(_found(text, POSITIVE_PHRASES))).cast("int").alias("positive_count"))
    d, pos = F.col("distress_count"), F.col("positive_count")
    return p.select(
        "post_id", "customer_id", "distress_count", "positive_count",
        first_match((d > pos, "NEGATIVE"), (pos > d, "POSITIVE"), otherwise="NEUTRAL")
        .alias("sentiment_label"),
        first_match((d > pos, 0.3), (pos > d, 0.7), otherwise=0.5).alias("sentiment_score"),
        first_match((d > pos, 0.6), (pos > d, 0.6), otherwise=0.5).alias("confidence_score"))


def financial_keywords(posts: DataFrame) -> DataFrame:
    text = F.lower(F.col("post_content"))
    found = F.when(_blank(F.col("post_content")), F.array().cast("array<string>")).otherwise(
        F.concat(_found(text, DISTRESS_PHRASES), _found(text, POSITIVE_PHRASES)))
    return unique_posts(posts).select("post_id", found.alias("financial_keywords")).withColumn(
        "contains_financial_keywords", F.size("financial_keywords") > 0)
