"""The search request log: popular texts, volumes and per-collection load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import strip_query, utc_hour
from termsift.operators.ranking import top_rows


def stripped_texts(requests: DataFrame) -> DataFrame:
    """Requests with ``query_text`` stripped; null and blank texts removed."""
    return requests.withColumn("query_text", strip_query("query_text")).where(
        F.col("query_text").isNotNull() & (F.col("query_text") != "")
    )


def popular_queries(requests: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, query_text, n_requests, n_sessions)`` for the ``k`` most requested texts.

    Grouping is on the stripped text exactly; ties are broken by text.  The
    per-text counts are pre-aggregated in every task, so the hot text costs no
    more than any other; only ``k`` rows per task reach the final top-k.
    """
    per_text = stripped_texts(requests).groupBy("query_text").agg(
        F.count(F.lit(1)).alias("n_requests"), F.countDistinct("session_key").alias("n_sessions")
    )
    ranked = top_rows(per_text, [F.col("n_requests").desc(), F.col("query_text").asc()], k)
    return ranked.select("rank", "query_text", "n_requests", "n_sessions")


def most_requested_text(requests: DataFrame) -> str | None:
    """The stripped, non-blank text found in most requests (ties: smallest text)."""
    top = popular_queries(requests, 1).collect()
    return top[0]["query_text"] if top else None


def hourly_volume(requests: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """``(hour_start, n_requests, n_blank, n_late)`` per UTC hour of ``requested_at``."""
    blank = F.coalesce(strip_query("query_text"), F.lit("")) == F.lit("")
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")) > F.lit(late_after_seconds * 1_000_000)
    return (
        requests.groupBy(utc_hour("requested_at").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.sum(blank.cast("bigint")).alias("n_blank"),
            F.sum(late.cast("bigint")).alias("n_late"),
        )
    )


# Reference SQL (DuckDB, tables as views by name) for the queries above.
_STRIP = r"regexp_replace({}, '^[\s\x0B\x1c-\x1f\x85\p{{Z}}]+|[\s\x0B\x1c-\x1f\x85\p{{Z}}]+$', '', 'g')"

MOST_REQUESTED_TEXTS_SQL = rf"""
WITH t AS (
  SELECT {_STRIP.format('query_text')} AS q, session_key FROM search_requests WHERE query_text IS NOT NULL),
g AS (
  SELECT q AS query_text, count(*) AS n_requests, count(DISTINCT session_key) AS n_sessions
  FROM t WHERE q <> '' GROUP BY q)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_requests DESC, query_text) AS rank, query_text, n_requests, n_sessions FROM g)
WHERE rank <= 20
"""

HOURLY_REQUEST_VOLUME_SQL = rf"""
SELECT date_trunc('hour', requested_at) AS hour_start,
       count(*) AS n_requests,
       sum(CASE WHEN query_text IS NULL OR {_STRIP.format('query_text')} = '' THEN 1 ELSE 0 END) AS n_blank,
       sum(CASE WHEN epoch_us(received_at) - epoch_us(requested_at) > 3600000000 THEN 1 ELSE 0 END) AS n_late
FROM search_requests GROUP BY 1
"""
