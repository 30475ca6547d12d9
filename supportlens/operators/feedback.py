"""Survey responses: score validity, satisfaction and sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CSAT_MIN, CSAT_MAX = 1, 5
SATISFIED_FROM = 4


def valid_score(score: Column) -> Column:
    return F.when(score.between(CSAT_MIN, CSAT_MAX), score)


def satisfied(score: Column) -> Column:
    """1 for 4-5, 0 for 1-3, null for missing or out-of-range scores."""
    return F.when(score.between(SATISFIED_FROM, CSAT_MAX), 1).when(
        score.between(CSAT_MIN, SATISFIED_FROM - 1), 0
    )


def sentiment(score: Column) -> Column:
    return (
        F.when(score.between(4, 5), "positive")
        .when(score == 3, "neutral")
        .when(score.between(1, 2), "negative")
    )


def responses_per_ticket(feedback: DataFrame) -> DataFrame:
    """Per ticket id with valid scores: their number (``responses``) and how many are ``satisfied``."""
    return feedback.where(valid_score(F.col("csat_score")).isNotNull()).groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(satisfied(F.col("csat_score")) == 1).alias("satisfied"),
    )


def csat_features(feedback: DataFrame) -> DataFrame:
    """Per response (repeats kept): valid score, satisfied flag, category from the score."""
    s = F.col("csat_score")
    return feedback.select(
        "feedback_id",
        "ticket_id",
        valid_score(s).cast("int").alias("csat_score"),
        satisfied(s).cast("int").alias("csat_satisfied"),
        sentiment(s).alias("csat_category"),
    )
