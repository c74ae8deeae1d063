"""What changes in the request log: trending texts and reformulated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.functions.text import strip_query
from termsift.operators.answers import zero_result_requests
from termsift.operators.requests import stripped_texts

DAY = 86_400_000_000  # microseconds
MONDAY = 4  # the first one is day 4 of the epoch


def weekly_requests(requests: DataFrame) -> DataFrame:
    """``(query_text, week, n_requests)``: requests for each text by the week they were made in, numbered from 1970."""
    week = F.floor((F.unix_micros("requested_at") - MONDAY * DAY) / (7 * DAY)).alias("week")
    return stripped_texts(requests).groupBy("query_text", week).agg(F.count(F.lit(1)).alias("n_requests"))


def trending_texts(weekly: DataFrame, least: int = 3, times: int = 3) -> DataFrame:
    """``(query_text, week_start, n_requests, n_before)``: texts asked far more often than in the four weeks before.

    That is at least ``least`` times in the week, and ``times`` the average of the
    four weeks.  Weeks start on Monday, 00:00 UTC.
    """
    before = F.sum("n_requests").over(Window.partitionBy("query_text").orderBy("week").rangeBetween(-4, -1))
    counted = weekly.withColumn("n_before", F.coalesce(before, F.lit(0)))
    found = counted.where((F.col("n_requests") >= least) & (4 * F.col("n_requests") >= times * F.col("n_before")))
    start = F.timestamp_micros((F.col("week") * 7 + MONDAY) * DAY).alias("week_start")
    return found.select("query_text", start, "n_requests", "n_before")


def query_reformulations(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """``(failed_text, next_text, n_times, n_sessions)``: texts that found something right after another found nothing.

    Both are requests of one session, next to each other in time.  Requests whose
    text is blank don't count as failed.
    """
    failed = zero_result_requests(requests, listing).select("request_id", "reason").checkpoint(eager=True)
    asked = requests.where("session_key is not null").select("session_key", "requested_at", "request_id", "top_k", strip_query("query_text").alias("text"))
    asked = asked.join(failed, "request_id", "left")
    found = F.col("reason").isNull() & F.coalesce(F.col("top_k") > 0, F.lit(True))
    order = Window.partitionBy("session_key").orderBy("requested_at", "request_id")
    pairs = asked.withColumn("next", F.lead(F.struct("text", found.alias("found"))).over(order))
    pairs = pairs.where("reason = 'no_match' and next.found and text != next.text")
    return pairs.groupBy(F.col("text").alias("failed_text"), F.col("next.text").alias("next_text")).agg(
        F.count(F.lit(1)).alias("n_times"), F.countDistinct("session_key").alias("n_sessions")
    )
