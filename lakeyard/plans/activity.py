"""App-activity reports over the ``app_events`` table: event levels, daily and
weekly active users, funnels, estimated user counts and load batches.

Each function takes the session and the folder holding the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeyard.functions import conform, normalize_name
from lakeyard.functions.dates import week_start
from lakeyard.operators import activity as act
from lakeyard.operators.aggregates import approx_distinct
from lakeyard.session import run_folder
from lakeyard.sources.files import write_parquet_counted
from lakeyard.sources.tables import read_table

# The ordered steps of the purchase funnel.
FUNNEL_STEPS = ["app_open", "view_item", "add_to_cart", "purchase"]

CLEAN_EVENTS_DDL = (
    "event_id bigint, user_id bigint, event_time timestamp_ntz, event_date date, event_name string, "
    "device string, country string, app_version string, received_at timestamp_ntz"
)


def events(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """The raw app events, optionally only the named columns."""
    df = read_table(spark, folder, "app_events")
    return df.select(*cols) if cols else df


def clean_events(raw: DataFrame) -> DataFrame:
    """Resent copies removed (one row per event_id; copies are identical, so
    any one), names trimmed and lower-cased, and the event date added."""
    first = raw.dropDuplicates(["event_id"])
    out = first.withColumns({"event_name": normalize_name("event_name"),
                             "event_date": F.to_date("event_time")})
    return conform(out, CLEAN_EVENTS_DDL)


LOAD_APP_EVENTS_SQL = """
SELECT DISTINCT ON (event_id) event_id, user_id, event_time, CAST(event_time AS DATE) AS event_date,
       lower(trim(event_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)))
         AS event_name,
       device, country, app_version, received_at
FROM app_events
"""


def load_app_events(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load raw app events into a clean event table at ``target`` (a new
    folder of this run by default) and return it read back. The number of
    dropped copies is written beside it as ``_load_report``."""
    path = target or f"{run_folder(spark, 'app_events')}/events"
    raw = events(spark, folder)
    written = write_parquet_counted(clean_events(raw), path)
    report = raw.agg(F.count("*").alias("rows_in")).select(
        "rows_in", F.lit(written).cast("bigint").alias("rows_loaded"),
        (F.col("rows_in") - F.lit(written)).alias("copies_dropped"))
    report.write.mode("overwrite").json(f"{path}_load_report")
    return spark.read.schema(CLEAN_EVENTS_DDL).parquet(path)


EVENTS_USER_DAY_SQL = """
SELECT user_id, CAST(event_time AS DATE) AS event_date, COUNT(*) AS num_events,
       COUNT(DISTINCT event_name) AS num_event_types
FROM app_events GROUP BY 1, 2
"""


def events_user_day(spark: SparkSession, folder: str) -> DataFrame:
    """Level 1: events and distinct event names per user per day."""
    out = act.events_user_day(events(spark, folder, "user_id", "event_time", "event_name"))
    return conform(out, "user_id bigint, event_date date, num_events bigint, num_event_types bigint")


EVENTS_USER_WEEK_SQL = f"""
SELECT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
       CAST(SUM(num_events) AS BIGINT) AS num_events, CAST(SUM(num_event_types) AS BIGINT) AS num_event_types
FROM ({EVENTS_USER_DAY_SQL}) l1 GROUP BY 1, 2
"""


def events_user_week(spark: SparkSession, folder: str) -> DataFrame:
    """Level 2: Level-1 measures summed per user per Monday-starting week."""
    out = act.events_user_week(events_user_day(spark, folder))
    return conform(out, "user_id bigint, week_start date, num_events bigint, num_event_types bigint")


DAILY_ACTIVE_USERS_SQL = f"""
SELECT event_date, COUNT(*) AS dau FROM ({EVENTS_USER_DAY_SQL}) l1 GROUP BY 1 ORDER BY 1 DESC
"""


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """User-day rows per date, newest first."""
    out = act.daily_active_users(events_user_day(spark, folder)).orderBy(F.col("event_date").desc())
    return conform(out, "event_date date, dau bigint")


WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT week_start, COUNT(DISTINCT user_id) AS wau FROM ({EVENTS_USER_WEEK_SQL}) l2 GROUP BY 1 ORDER BY 1 DESC
"""


def weekly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct known users per week, newest first."""
    out = act.weekly_active_users(events_user_week(spark, folder)).orderBy(F.col("week_start").desc())
    return conform(out, "week_start date, wau bigint")


WEEKLY_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week
                FROM app_events WHERE user_id IS NOT NULL),
seen AS (SELECT user_id, week, MIN(week) OVER (PARTITION BY user_id) AS cohort_week FROM active),
counted AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, COUNT(*) AS active_users
            FROM seen GROUP BY ALL)
SELECT cohort_week, weeks_since, FIRST_VALUE(active_users) OVER (PARTITION BY cohort_week ORDER BY weeks_since)
       AS cohort_users, active_users,
       active_users / FIRST_VALUE(active_users) OVER (PARTITION BY cohort_week ORDER BY weeks_since) AS retention
FROM counted
"""


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many users first seen in a week are active again in each later week.

    A user's weeks are collected as a set, which is small for any user (one
    entry a week), so the events are shuffled once, after a partial aggregation."""
    events = read_table(spark, folder, "app_events").where(F.col("user_id").isNotNull())
    users = events.groupBy("user_id").agg(F.collect_set(week_start(F.to_date("event_time"))).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counted = active.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")).agg(
        F.count("*").alias("active_users"))
    cohorts = counted.where("weeks_since = 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    return conform(
        counted.join(cohorts, "cohort_week").withColumn("retention", F.col("active_users") / F.col("cohort_users")),
        "cohort_week date, weeks_since int, cohort_users bigint, active_users bigint, retention double")


_TRIM_CHARS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)"

EVENT_FUNNEL_SQL = f"""
WITH e AS (SELECT user_id, event_time AS t, lower(trim(event_name, {_TRIM_CHARS})) AS n
           FROM app_events WHERE user_id IS NOT NULL),
s1 AS (SELECT user_id, MIN(t) AS at FROM e WHERE n = 'app_open' GROUP BY 1),
s2 AS (SELECT e.user_id, MIN(e.t) AS at FROM e JOIN s1 ON e.user_id = s1.user_id
       WHERE e.n = 'view_item' AND e.t > s1.at GROUP BY 1),
s3 AS (SELECT e.user_id, MIN(e.t) AS at FROM e JOIN s2 ON e.user_id = s2.user_id
       WHERE e.n = 'add_to_cart' AND e.t > s2.at GROUP BY 1),
s4 AS (SELECT e.user_id, MIN(e.t) AS at FROM e JOIN s3 ON e.user_id = s3.user_id
       WHERE e.n = 'purchase' AND e.t > s3.at GROUP BY 1)
SELECT 1 AS step, 'app_open' AS step_name, COUNT(*) AS users FROM s1
UNION ALL SELECT 2, 'view_item', COUNT(*) FROM s2
UNION ALL SELECT 3, 'add_to_cart', COUNT(*) FROM s3
UNION ALL SELECT 4, 'purchase', COUNT(*) FROM s4
"""


def event_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users reaching each step of the app_open > view_item > add_to_cart >
    purchase funnel in time order (names trimmed and lower-cased)."""
    ev = events(spark, folder, "user_id", "event_time", "event_name").withColumn(
        "event_name", normalize_name("event_name"))
    return act.event_funnel(ev, FUNNEL_STEPS)


APPROX_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS dau_estimate
FROM app_events WHERE user_id IS NOT NULL GROUP BY 1
"""


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct known users per day from mergeable sketches."""
    ev = events(spark, folder, "user_id", "event_time").where(F.col("user_id").isNotNull())
    out = approx_distinct(ev.withColumn("event_date", F.to_date("event_time")), ["event_date"], "user_id")
    return conform(out.withColumnRenamed("estimate", "dau_estimate"), "event_date date, dau_estimate double")


TIME_BUCKET_BATCHES_SQL = """
SELECT CAST(floor(epoch(received_at) / 300) AS BIGINT) AS batch_id,
       to_timestamp(floor(epoch(received_at) / 300) * 300)::TIMESTAMP AS batch_start,
       to_timestamp(floor(epoch(received_at) / 300) * 300 + 300)::TIMESTAMP AS batch_end,
       COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users,
       MIN(event_time) AS min_event_time, MAX(event_time) AS max_event_time
FROM app_events GROUP BY 1, 2, 3
"""


def time_bucket_batches(spark: SparkSession, folder: str, width_seconds: int = 300) -> DataFrame:
    """Events assigned to five-minute load batches by arrival time, one report
    row per batch."""
    out = act.time_bucket_batches(events(spark, folder, "user_id", "event_time", "received_at"),
                                  "received_at", width_seconds)
    return conform(out, "batch_id bigint, batch_start timestamp_ntz, batch_end timestamp_ntz, n_rows bigint, "
                        "n_users bigint, min_event_time timestamp_ntz, max_event_time timestamp_ntz")


STREAM_HOURLY_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       lower(trim(event_name, {_TRIM_CHARS})) AS event_name, COUNT(DISTINCT event_id) AS events
FROM app_events GROUP BY 1, 2, 3
"""


def stream_hourly_event_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Distinct events per hour of event time and normalised name, maintained
    by a restartable streaming aggregation over events in arrival order."""
    from lakeyard.streaming.events import hourly_event_counts_stream
    root = root or run_folder(spark, "hourly_events")
    return conform(hourly_event_counts_stream(spark, folder, root),
                   "window_start timestamp_ntz, window_end timestamp_ntz, event_name string, events bigint")


STREAM_USER_DAY_ACTIVITY_SQL = """
SELECT user_id, CAST(event_time AS DATE) AS event_date, COUNT(*) AS num_events,
       COUNT(DISTINCT event_name) AS num_event_types
FROM (SELECT DISTINCT * FROM app_events) t GROUP BY 1, 2
"""


def stream_user_day_activity(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per-user daily activity maintained from the event stream, each event
    counted once."""
    from lakeyard.streaming.events import user_day_activity_stream
    root = root or run_folder(spark, "user_day_activity")
    return conform(user_day_activity_stream(spark, folder, root),
                   "user_id bigint, event_date date, num_events bigint, num_event_types bigint")


STREAM_TIME_BUCKET_BATCHES_SQL = f"""
SELECT * FROM ({TIME_BUCKET_BATCHES_SQL}) b
WHERE batch_end <= (SELECT MAX(received_at) FROM app_events) - INTERVAL 10 MINUTE
"""


def stream_time_bucket_batches(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Five-minute load batches by arrival time, from a watermarked stream:
    every batch closed by the watermark (ten minutes behind the latest
    arrival), reported once."""
    from lakeyard.streaming.events import load_batches_stream
    root = root or run_folder(spark, "load_batches")
    return conform(load_batches_stream(spark, folder, root),
                   "batch_id bigint, batch_start timestamp_ntz, batch_end timestamp_ntz, n_rows bigint, "
                   "n_users bigint, min_event_time timestamp_ntz, max_event_time timestamp_ntz")


STREAM_LATE_ARRIVALS_SQL = f"""
SELECT batch_id, batch_start, n_rows AS n_arrived, n_rows AS n_reported, 0 AS n_late
FROM ({STREAM_TIME_BUCKET_BATCHES_SQL}) closed
"""


def stream_late_arrivals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """How many events each closed load batch missed because they came after
    it had been reported. A first run over all events misses none."""
    reported = stream_time_bucket_batches(spark, folder, root)
    return conform(act.late_arrivals(time_bucket_batches(spark, folder), reported),
                   "batch_id bigint, batch_start timestamp_ntz, n_arrived bigint, n_reported bigint, n_late bigint")


USER_SESSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT ON (event_id) user_id, event_time,
         lower(trim(event_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160))) = 'purchase' AS bought
  FROM app_events WHERE user_id IS NOT NULL),
g AS (SELECT *, event_time - LAG(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause FROM e),
s AS (SELECT *, COUNT(*) FILTER (WHERE pause IS NULL OR pause >= INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM g)
SELECT user_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end, COUNT(*) AS events, BOOL_OR(bought) AS purchased
FROM s GROUP BY user_id, session
"""


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's events split wherever the user paused for 30 minutes or more,
    with the session's length and whether it led to a purchase."""
    ev = events(spark, folder, "event_id", "user_id", "event_time", "event_name").where("user_id IS NOT NULL")
    return act.sessions(ev.dropDuplicates(["event_id"]).withColumn(
        "purchased", normalize_name("event_name") == "purchase"), "user_id", "event_time", "30 minutes", {
            "events": F.count("*"), "purchased": F.max("purchased")})
