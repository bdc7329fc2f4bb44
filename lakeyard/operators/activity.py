"""User-activity operators: event levels, active users, funnels, load batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeyard.functions.dates import week_start


def events_user_day(events: DataFrame, user: str = "user_id", ts: str = "event_time",
                    name: str = "event_name") -> DataFrame:
    """Level 1: per (user, day) the number of events and of distinct event
    names (compared exactly). A null user is its own group."""
    return (events.groupBy(F.col(user).alias("user_id"), F.to_date(ts).alias("event_date"))
                  .agg(F.count("*").alias("num_events"), F.count_distinct(name).alias("num_event_types")))


def events_user_week(l1: DataFrame) -> DataFrame:
    """Level 2: Level-1 measures summed per (user, Monday-starting week); a
    name seen on two days of a week counts twice."""
    return (l1.groupBy("user_id", week_start("event_date").alias("week_start"))
              .agg(F.sum("num_events").alias("num_events"), F.sum("num_event_types").alias("num_event_types")))


def daily_active_users(l1: DataFrame) -> DataFrame:
    """User-day rows per date (a day's null-user group counts as one user)."""
    return l1.groupBy("event_date").agg(F.count("*").alias("dau"))


def weekly_active_users(l2: DataFrame) -> DataFrame:
    """Known users per week. Level 2 has one row per (user, week), so counting
    non-null users counts distinct ones without a distinct aggregation."""
    return l2.groupBy("week_start").agg(F.count("user_id").alias("wau"))


def event_funnel(events: DataFrame, steps: Sequence[str], user: str = "user_id", ts: str = "event_time",
                 name: str = "event_name") -> DataFrame:
    """Users reaching each step of an ordered funnel.

    Step 1 is reached at a user's earliest event named ``steps[0]``; step k at
    the earliest event named ``steps[k-1]`` strictly after step k-1 was reached.

    The events are read and shuffled once, by user and hour, so that no task
    gathers a very active user. One pass in time order tells for each hour how
    far it takes a user who enters it with 0, 1, 2, ... steps done. A user's hours
    are then chained, one small row each.
    """
    hour = ["_u", "_day", "_hour"]
    so_far = Window.partitionBy(*hour).orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = events.where(F.col(user).isNotNull() & F.col(ts).isNotNull() & F.col(name).isin(list(steps))).select(
        F.col(user).alias("_u"), F.to_date(ts).alias("_day"), F.hour(ts).alias("_hour"), F.col(ts).alias("_t"),
        F.col(name).alias("_n"))
    # _at_i_k: when step k is reached in this hour by a user who enters it with i steps done.
    for ahead in range(1, len(steps) + 1):
        reached = {}
        for done in range(len(steps) - ahead + 1):
            k = done + ahead
            next_step = F.col("_n") == steps[k - 1]
            if ahead > 1:
                next_step &= F.col("_t") > F.col(f"_at_{done}_{k - 1}")
            reached[f"_at_{done}_{k}"] = F.min(F.when(next_step, F.col("_t"))).over(so_far)
        ev = ev.withColumns(reached)
    leaves_with = F.array(*(
        F.lit(done) + sum((F.count(f"_at_{done}_{k}") > 0).cast("int") for k in range(done + 1, len(steps) + 1))
        for done in range(len(steps))), F.lit(len(steps)))
    hours = ev.groupBy(*hour).agg(leaves_with.alias("_after"))
    users = hours.groupBy("_u").agg(F.array_sort(F.collect_list(F.struct("_day", "_hour", "_after"))).alias("_hours")).select(
        F.aggregate("_hours", F.lit(0), lambda done, h: F.element_at(h["_after"], done + 1)).alias("_done"))
    counts = users.agg(F.array(*(
        F.struct(F.lit(k).alias("step"), F.lit(step).alias("step_name"), F.count_if(F.col("_done") >= k).alias("users"))
        for k, step in enumerate(steps, start=1))).alias("_steps"))
    return counts.select(F.inline("_steps")).orderBy("step")


def sessions(events: DataFrame, user: str, ts: str, pause: str, measures: Mapping[str, Column]) -> DataFrame:
    """One row per session: a user's events up to the first ``pause`` of that
    length or longer. Gives ``session_start`` and ``session_end``, the times of the
    first and last event, and the given aggregates. Events are sorted and
    joined one after another, so a very active user takes no more memory."""
    # A session window ends one pause after its last event and still takes an event
    # at that very moment, so the pause is set one microsecond shorter.
    out = events.groupBy(user, F.session_window(ts, f"{pause} -1 microseconds").alias("_session")).agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), *[c.alias(name) for name, c in measures.items()])
    return out.drop("_session")


def epoch_seconds_ntz(c: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-less timestamp, from its
    fields, so the session time zone plays no part."""
    return (F.unix_date(F.to_date(c)).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
            + F.floor(F.second(c)))


def time_bucket_batches(events: DataFrame, ts: str = "received_at", width_seconds: int = 300,
                        user: str = "user_id", event_ts: str = "event_time") -> DataFrame:
    """Assign rows to fixed load batches by arrival time and report each batch.

    A row belongs to the batch whose range [start, start + width) holds its
    ``ts``; ranges start at whole multiples of ``width_seconds`` since the
    epoch, and ``batch_id`` is that multiple. Per non-empty batch: rows, known
    distinct users, and the earliest and latest event time.
    """
    bid = F.floor(epoch_seconds_ntz(F.col(ts)) / width_seconds).cast("long")
    tagged = events.withColumn("batch_id", bid)
    out = tagged.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct(user).alias("n_users"),
        F.min(event_ts).alias("min_event_time"), F.max(event_ts).alias("max_event_time"))
    start = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(
        secs=(F.col("batch_id") * width_seconds).cast("decimal(18,6)"))
    return out.select("batch_id", start.alias("batch_start"),
                      (start + F.make_dt_interval(secs=F.lit(width_seconds))).alias("batch_end"),
                      "n_rows", "n_users", "min_event_time", "max_event_time")


def late_arrivals(arrived: DataFrame, reported: DataFrame) -> DataFrame:
    """Rows that came too late for their load batch.

    Both inputs have a row per batch (``batch_id``, ``n_rows``): ``arrived`` counts
    all rows that are there now, ``reported`` those counted when the batch closed.
    Gives every batch up to the last reported one, also those whose rows all came late."""
    last = reported.agg(F.max("batch_id")).first()[0]
    counted = reported.select("batch_id", F.col("n_rows").alias("n_reported"))
    n_reported = F.coalesce("n_reported", F.lit(0))
    return (arrived.where(F.col("batch_id") <= F.lit(last)).join(counted, "batch_id", "left")
            .select("batch_id", "batch_start", F.col("n_rows").alias("n_arrived"), n_reported.alias("n_reported"),
                    (F.col("n_rows") - n_reported).alias("n_late")))
