"""Warehouse loading: upserts, keyed updates, soft deletes, Type 2 history
and load audit rows.

Parquet tables cannot be updated in place, so each operator returns the next
state of a table as a DataFrame; callers write it to a new location and switch
to it only after the write succeeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeyard.operators.joins import match_keys


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once."""
    return df.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > 1).select(*keys)


def upsert_scd1(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                active_col: str | None = "is_active") -> DataFrame:
    """Insert-or-replace by key: each batch row replaces all attributes of its
    key (and is marked active); other target rows stay. Times are not
    compared, so an older row overwrites a newer one. A batch holding a key
    twice is rejected, as a unique index would."""
    if not duplicate_keys(batch, keys).isEmpty():
        raise ValueError(f"batch holds duplicate keys on {list(keys)}")
    incoming = batch.withColumn(active_col, F.lit(True)) if active_col else batch
    incoming = incoming.select(*target.columns)
    return target.join(batch.select(*keys), list(keys), "left_anti").unionByName(incoming)


def fold_upserts(lines: DataFrame, keys: Sequence[str], batch_order: Sequence[str],
                 active_col: str | None = "is_active") -> DataFrame:
    """State after upserting every batch in ``batch_order`` order into an empty
    table: per key, the row of the latest batch holding it (batches must hold
    each key at most once). One map-side combined aggregation instead of one
    rewrite per batch."""
    from lakeyard.operators.cleanse import keep_latest
    out = keep_latest(lines, keys, batch_order)
    return out.withColumn(active_col, F.lit(True)) if active_col else out


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the rows whose key the target lacks; existing keys stay unchanged."""
    return target.unionByName(rows.select(*target.columns).join(target.select(*keys), list(keys), "left_anti"))


def update_by_key(target: DataFrame, patch: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Keyed update: target rows whose key is in ``patch`` take the patch's
    ``columns``; everything else stays. Unknown patch keys are ignored. The
    patch must hold each key once."""
    p = patch.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    joined = target.join(p, list(keys), "left")
    return joined.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in target.columns])


def deactivate_missing(target: DataFrame, snapshot_keys: DataFrame, keys: Sequence[str],
                       active_col: str = "is_active") -> DataFrame:
    """Soft delete: target rows whose key is absent from a full snapshot become
    inactive; others keep their flag. Snapshot keys missing from the target
    are not added."""
    present = snapshot_keys.select(*keys).distinct().withColumn("_present", F.lit(True))
    joined = target.join(present, list(keys), "left")
    flag = F.when(F.col("_present").isNull(), F.lit(False)).otherwise(F.col(active_col))
    return joined.select(*[flag.alias(c) if c == active_col else F.col(c) for c in target.columns])


# Lines of one member that a single window task may order; members with more
# are split into time ranges ordered in parallel.
HISTORY_CHUNK_ROWS = 1_000_000


def history_scd2(changes: DataFrame, keys: Sequence[str], ts: str, tracked: Sequence[str],
                 order: Sequence[Column] = (), chunk_rows: int | None = None) -> DataFrame:
    """Type 2 history: one row per version of each member.

    Rows are ordered per key by ``ts`` then ``order``; a row starts a new
    version when any ``tracked`` value differs from the previous row's (nulls
    equal); the first row always does. ``valid_from`` is the row's ``ts``,
    ``valid_to`` the next version's start (null for the current one), and
    ``version`` counts from 1.

    When a count proves no member has more than ``chunk_rows`` lines, each
    member is ordered by one window task. Otherwise the lines are written once
    under the checkpoint folder and every large member is split into time
    ranges at its own approximate quantiles; ranges are ordered in parallel,
    and small per-range tables carry the previous line, the version count and
    the next version's start across range boundaries.
    """
    limit = chunk_rows or HISTORY_CHUNK_ROWS
    if chunk_rows is None:
        largest = changes.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        if largest <= limit:
            return _history_in_one_window(changes, keys, ts, tracked, order)
    from lakeyard.session import materialize
    return _history_in_ranges(materialize(changes, "history_lines"), keys, ts, tracked, order, limit)


def _history_in_one_window(changes, keys, ts, tracked, order):
    w = Window.partitionBy(*keys).orderBy(F.col(ts), *order)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = changes.withColumn("_first", F.row_number().over(w) == 1).withColumn("_same", same)
    versions = starts.where(F.col("_first") | ~F.coalesce(F.col("_same"), F.lit(False)))
    return versions.select(
        *keys,
        F.row_number().over(w).cast("int").alias("version"),
        *tracked,
        F.col(ts).alias("valid_from"),
        F.lead(ts).over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def _history_in_ranges(changes, keys, ts, tracked, order, limit):
    keys = list(keys)
    sort_key = F.struct(F.col(ts), *order)
    # Time ranges of large members, cut at approximate quantiles of their times.
    sizes = changes.groupBy(*keys).agg(F.count("*").alias("_n"))
    big = sizes.where(F.col("_n") > limit)
    largest = sizes.agg(F.max("_n")).first()[0] or 0
    ranges = max(2, 4 * largest // limit)
    t = F.unix_micros(F.col(ts)).cast("double")
    cuts = (match_keys(changes, big, keys)
                   .groupBy(*keys).agg(F.percentile_approx(t, [i / ranges for i in range(1, ranges)], 4 * ranges).alias("_cuts")))
    ranged = (match_keys(changes, cuts, keys, "left")
                     .withColumn("_r", F.coalesce(F.size(F.filter("_cuts", lambda b: b <= t)), F.lit(0)))
                     .drop("_cuts"))
    inside = Window.partitionBy(*keys, "_r").orderBy(F.col(ts), *order)
    # The last line of each range, handed to the first line of the next non-empty range.
    last = ranged.groupBy(*keys, "_r").agg(F.max_by(F.struct(*tracked), sort_key).alias("_last"))
    prev_range = Window.partitionBy(*keys).orderBy("_r")
    carried = last.select(*keys, "_r", F.lag("_last").over(prev_range).alias("_carry"))
    lined = match_keys(ranged, carried, keys + ["_r"])
    same = F.lit(True)
    for c in tracked:
        before = F.when(F.row_number().over(inside) == 1, F.col("_carry")[c]).otherwise(F.lag(c).over(inside))
        same = same & F.col(c).eqNullSafe(before)
    first_of_member = (F.row_number().over(inside) == 1) & F.col("_carry").isNull()
    versions = (lined.withColumn("_new", first_of_member | ~same)
                     .where(F.col("_new")).drop("_new", "_carry"))
    # Version numbers: versions in earlier ranges, plus the position in this range.
    counts = versions.groupBy(*keys, "_r").agg(F.count("*").alias("_vc"), F.min_by(F.col(ts), sort_key)
                                                .alias("_first_ts"))
    offsets = counts.select(
        *keys, "_r",
        F.coalesce(F.sum("_vc").over(prev_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         .alias("_voff"),
        F.lead("_first_ts").over(prev_range).alias("_next_ts"))
    numbered = match_keys(versions, offsets, keys + ["_r"])
    return numbered.select(
        *keys,
        (F.col("_voff") + F.row_number().over(inside)).cast("int").alias("version"),
        *tracked,
        F.col(ts).alias("valid_from"),
        F.coalesce(F.lead(ts).over(inside), F.col("_next_ts")).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def extend_history(history: DataFrame, lines: DataFrame, key: str, ts: str, tracked: Sequence[str],
                   order: Sequence[str]) -> DataFrame:
    """Take new ``lines`` into a stored Type 2 ``history``, also lines older than
    those it has seen, and return the versions that this adds or changes.

    The result has a row per version like :func:`history_scd2`, and ``seen``: the
    times of the lines that found the member so, each with its ``order`` values.
    A late line splits the version it falls into where the next such line
    confirms the old state. Loading lines in any order and any number of times
    gives one history. Versions keep or raise their number, so storing the result
    by (key, version) brings ``history`` up to date; members without new lines
    are not read further than their key, and not written."""
    place = F.struct(ts, *order)
    touched = lines.select(key).distinct()
    known = history.join(touched, key, "left_semi")
    before = known.select(key, *tracked, F.explode("seen").alias("_place"))
    every = before.unionByName(lines.select(key, *tracked, place.alias("_place"))).dropDuplicates([key, "_place"])
    line = Window.partitionBy(key).orderBy("_place")
    state = F.struct(*tracked)
    starts = every.withColumn("_new", F.when(F.lag(state).over(line).eqNullSafe(state), 0).otherwise(1))
    versions = starts.withColumn("version", F.sum("_new").over(line).cast("int")).groupBy(key, "version").agg(
        F.first(state).alias("_state"), F.array_sort(F.collect_list("_place")).alias("seen"))
    start = F.col("seen")[0][ts]
    dated = versions.select(key, "version", "_state.*", start.alias("valid_from"), F.lead(start).over(
        Window.partitionBy(key).orderBy("version")).alias("valid_to"), "seen").withColumn("is_current", F.col("valid_to").isNull())
    old = known.select(key, "version", F.struct(*dated.columns).alias("_old"))
    return dated.join(old, [key, "version"], "left").where(
        ~F.col("_old").eqNullSafe(F.struct(*(dated[c] for c in dated.columns)))).select(*(dated[c] for c in dated.columns))


def load_history_row(spark: SparkSession, batch_id: str, pipeline: str, table: str, path: str | None,
                     source_count: int | None, staging_count: int | None, load_ts) -> DataFrame:
    """One load-history row (dw count left empty for a later backfill)."""
    return spark.createDataFrame(
        [(batch_id, pipeline, table, path, source_count, staging_count, None, load_ts)],
        "batch_id string, pipeline string, table_name string, file_path string, row_count_source bigint, "
        "row_count_staging bigint, row_count_dw bigint, load_ts timestamp")


def stage_batch(df: DataFrame, target: str, batch_id: str, load_ts, schema: str | None = None) -> int:
    """Append one batch to a staging table partitioned by ``batch_id``: rows
    are cast to ``schema`` (when given) but not cleansed, and tagged with the
    batch id and the load time. Returns the number of rows staged, counted
    while writing."""
    from lakeyard.functions.schema import conform
    from lakeyard.sources.files import write_parquet_counted
    rows = conform(df, schema) if schema else df
    tagged = rows.withColumns({"batch_id": F.lit(batch_id), "load_ts": F.lit(load_ts).cast("timestamp")})
    return write_parquet_counted(tagged, target, mode="append", partition_by=["batch_id"])


def stage_batch_into(df: DataFrame, table: str, batch_id: str, load_ts) -> int:
    """Append one batch to a catalog staging table partitioned by
    ``batch_id`` (the partition is registered in the catalog): rows are cast
    to the table's columns, not cleansed, and tagged with the batch id and
    the load time. Returns the number of rows staged, counted while writing."""
    from pyspark.sql import Observation
    spark = df.sparkSession
    schema = spark.table(table).schema
    tagged = df.withColumns({"batch_id": F.lit(batch_id), "load_ts": F.lit(load_ts).cast("timestamp")})
    obs = Observation(f"stage_{batch_id}")
    rows = tagged.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    return int(obs.get["rows"])


def backfill_load_counts(history: DataFrame, counts: DataFrame) -> DataFrame:
    """Set ``row_count_dw`` where (batch_id, pipeline, table_name) match."""
    return update_by_key(history, counts, ["batch_id", "pipeline", "table_name"], ["row_count_dw"])
