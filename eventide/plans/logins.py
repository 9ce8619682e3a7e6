"""Batch jobs over the login log (`login_events`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.logins import fail_streaks, successes_after_streaks
from eventide.session import use_utc
from eventide.sources.tables import read_table


def login_fail_streaks(spark: SparkSession, tables_dir: str, max_gap_s: int = 2) -> DataFrame:
    """Runs of at least two rapid login failures per user."""
    use_utc(spark)
    return fail_streaks(read_table(spark, tables_dir, "login_events"), max_gap_s)


def login_success_after_failures(spark: SparkSession, tables_dir: str, max_wait_s: int = 2) -> DataFrame:
    """Successful logins right after a run of failures, a sign of a guessed password."""
    use_utc(spark)
    return successes_after_streaks(read_table(spark, tables_dir, "login_events"), max_wait_s)


# ---------------------------------------------------------------- reference SQL

LOGIN_FAIL_STREAKS_SQL = """
WITH e AS (SELECT user_id, epoch_s AS t, lower(trim(outcome)) AS o FROM login_events),
f AS (SELECT user_id, t, count(*) AS m FROM e WHERE o = 'fail' GROUP BY ALL),
s AS (SELECT DISTINCT user_id, t FROM e WHERE o = 'success'),
g AS (SELECT f.*, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS pt FROM f),
b AS (SELECT g.*, (pt IS NULL OR t - pt > 2 OR EXISTS (
        SELECT 1 FROM s WHERE s.user_id = g.user_id AND s.t > g.pt AND s.t < g.t)) AS brk FROM g),
k AS (SELECT b.*, sum(CASE WHEN brk THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY t) AS sid FROM b)
SELECT user_id, min(t) AS start_s, max(t) AS end_s, CAST(sum(m) AS BIGINT) AS fails
FROM k GROUP BY user_id, sid HAVING sum(m) >= 2
"""

LOGIN_SUCCESS_AFTER_FAILURES_SQL = f"""
WITH k AS ({LOGIN_FAIL_STREAKS_SQL}),
s AS (SELECT user_id, epoch_s AS t, min(ip) AS ip FROM login_events WHERE lower(trim(outcome)) = 'success' GROUP BY ALL)
SELECT k.user_id, start_s, end_s, fails, min(s.t) AS success_s, arg_min(struct_pack(ip := s.ip), s.t).ip AS ip
FROM k JOIN s ON s.user_id = k.user_id AND s.t BETWEEN k.end_s AND k.end_s + 2 GROUP BY ALL
"""
