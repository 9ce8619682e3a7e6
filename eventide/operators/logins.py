"""Bursts of login failures per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import normalized_word
from eventide.operators.scans import last_non_null

FAIL = "fail"
SUCCESS = "success"


def outcomes_per_second(logins: DataFrame) -> DataFrame:
    """One row per (user_id, epoch_s): failures there and whether a success happened there.

    Tied failures are 0 s apart and no success lies strictly between them, so
    they always share a streak; grouping them first makes time unique per user.
    """
    outcome = normalized_word("outcome")
    return (logins.select("user_id", "epoch_s", outcome.alias("o"))
            .filter(F.col("o").isin(FAIL, SUCCESS))
            .groupBy("user_id", "epoch_s")
            .agg(F.count_if(F.col("o") == FAIL).alias("fails"),
                 F.max(F.col("o") == SUCCESS).alias("has_success")))


def fail_streaks(logins: DataFrame, max_gap_s: int = 2, min_fails: int = 2,
                 chunk_s: int = 86_400) -> DataFrame:
    """Maximal runs of a user's failures, each within max_gap_s of the previous
    one and with no success strictly between; runs of at least min_fails.

    Output: user_id, start_s, end_s, fails. The ordered steps are chunked
    scans over (user, day), so a very active user is spread over many tasks.
    """
    per_s = outcomes_per_second(logins).withColumns({
        "fail_t": F.when(F.col("fails") > 0, F.col("epoch_s")),
        "success_t": F.when(F.col("has_success"), F.col("epoch_s")),
    })
    before = last_non_null(per_s, ["user_id"], "epoch_s", ["fail_t", "success_t"],
                           include_current=False, suffix="_before", chunk_size=chunk_s)
    fails = before.filter(F.col("fails") > 0)
    starts = (F.col("fail_t_before").isNull()
              | (F.col("epoch_s") - F.col("fail_t_before") > max_gap_s)
              | (F.col("success_t_before") > F.col("fail_t_before")))
    marked = fails.withColumn("start_t", F.when(starts, F.col("epoch_s")))
    streaks = last_non_null(marked, ["user_id"], "epoch_s", ["start_t"], include_current=True,
                            suffix="_run", chunk_size=chunk_s)
    return (streaks.groupBy("user_id", F.col("start_t_run").alias("start_s"))
            .agg(F.max("epoch_s").alias("end_s"), F.sum("fails").cast("bigint").alias("fails"))
            .filter(F.col("fails") >= min_fails))


def successes_after_streaks(logins: DataFrame, max_wait_s: int = 2, max_gap_s: int = 2, min_fails: int = 2,
                            chunk_s: int = 86_400) -> DataFrame:
    """Failure streaks that end in a success at most max_wait_s after their last failure.

    Output: the columns of `fail_streaks`, success_s (the earliest such
    success) and ip (the smallest one of the user's successes in that second). A
    success in the second of the last failure counts as after it. A success ends
    only the last streak before it. The next success is found by the chunked
    scan, backwards in time.
    """
    outcome = normalized_word("outcome")
    seconds = (logins.select("user_id", "epoch_s", "ip", outcome.alias("o")).filter(F.col("o").isin(FAIL, SUCCESS))
               .groupBy("user_id", "epoch_s")
               .agg(F.max(F.col("o") == SUCCESS).alias("success"), F.min(F.when(F.col("o") == SUCCESS, F.col("ip"))).alias("ip")))
    back = seconds.select("user_id", "epoch_s", (-F.col("epoch_s")).alias("back"), F.when(F.col("success"), F.struct("epoch_s", "ip")).alias("s"))
    following = last_non_null(back, ["user_id"], "back", ["s"], suffix="_next", chunk_size=chunk_s)
    ended = (fail_streaks(logins, max_gap_s, min_fails, chunk_s)
             .join(following.select("user_id", F.col("epoch_s").alias("end_s"), F.col("s_next").alias("s")), ["user_id", "end_s"])
             .filter(F.col("s.epoch_s") - F.col("end_s") <= max_wait_s))
    last = F.max_by(F.struct("start_s", "end_s", "fails", "s.ip"), "end_s")
    return (ended.groupBy("user_id", F.col("s.epoch_s").alias("success_s")).agg(last.alias("r"))
            .select("user_id", "r.start_s", "r.end_s", "r.fails", "success_s", "r.ip"))
