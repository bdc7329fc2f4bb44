"""Profiling, constraint checks, reconciliation and quarantine."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DateType, StringType, TimestampNTZType, TimestampType

from lakeyard.operators.joins import BROADCAST_ROW_LIMIT, proven_rows


def check_constraints(df: DataFrame, rules: Mapping[str, Column],
                      unique: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Violation count per rule as ``(rule, violations)`` rows, zero counts
    included.

    ``rules`` map a rule name to a predicate that is true for a violating row
    (a null predicate is no violation); all are counted in one pass.
    ``unique`` rules count the rows whose (non-null) key occurs more than once.
    """
    counts = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules.items()])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"`{name}`").cast("bigint").alias("violations"))
        for name in rules])).alias("r")).select("r.*")
    parts = []
    for name, key in (unique or {}).items():
        dup = (df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in key)))
                 .groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > 1)
                 .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
                 .select(F.lit(name).alias("rule"), "violations"))
        parts.append(dup)
    out = stacked
    for p in parts:
        out = p.unionByName(out)
    return out


def check_foreign_keys(fact: DataFrame, refs: Sequence[tuple[str, str, DataFrame, str]],
                       broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Orphans per reference ``(name, fact column, parent table, parent column)``:
    ``orphan_rows`` counts fact rows with a non-null key missing from the
    parent, ``orphan_keys`` the distinct such keys. Null keys are no orphans.

    References whose parent keys are proven small are checked together in one
    pass over the fact: each parent's keys are broadcast to flag orphans, and
    only the (reference, key) pairs of orphan rows move on. A parent too large
    to broadcast is checked on its own: fact rows are first counted per key
    (combined map-side, over that one column) and only the distinct keys are
    anti-joined, so the whole fact never shuffles."""
    small, large = [], []
    for name, col, parent, pcol in refs:
        keys = parent.select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct()
        (small if proven_rows(keys, broadcast_limit) <= broadcast_limit else large).append((name, col, keys))
    parts = []
    if small:
        flagged, pairs, any_orphan = fact, [], F.lit(False)
        for name, col, keys in small:
            flag = f"_known_{name}"
            flagged = flagged.join(F.broadcast(keys.withColumn(flag, F.lit(True))), col, "left")
            orphan = F.col(col).isNotNull() & F.col(flag).isNull()
            any_orphan = any_orphan | orphan
            pairs.append(F.when(orphan, F.struct(F.lit(name).alias("fk"), F.col(col).cast("string").alias("key"))))
        # Orphans are rare: a plain filter keeps only rows with one before the
        # (interpreted) array step runs.
        emitted = flagged.where(any_orphan).select(
            F.explode(F.filter(F.array(*pairs), lambda p: p.isNotNull())).alias("p"))
        per_key = emitted.groupBy("p.fk", "p.key").agg(F.count("*").alias("n"))
        parts.append(per_key.groupBy("fk").agg(F.sum("n").alias("orphan_rows"), F.count("*").alias("orphan_keys")))
    for name, col, keys in large:
        per_key = fact.select(col).where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
        orphans = per_key.join(keys, col, "left_anti")
        parts.append(orphans.agg(F.sum("n").alias("orphan_rows"), F.count("*").alias("orphan_keys"))
                            .select(F.lit(name).alias("fk"), "orphan_rows", "orphan_keys"))
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    names = fact.sparkSession.createDataFrame([(r[0], i) for i, r in enumerate(refs)], "fk string, _pos int")
    return (names.join(found, "fk", "left")
                 .select("fk", F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                         F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys"), "_pos")
                 .orderBy("_pos").drop("_pos"))


def check_not_empty(df: DataFrame, label: str) -> None:
    """End check: raise when ``df`` has no rows."""
    if df.isEmpty():
        raise RuntimeError(f"end check failed: {label} is empty")


def check_inputs(spark: SparkSession, folder: str, names: Sequence[str], suffix: str = ".parquet") -> DataFrame:
    """Begin check report, one row per expected input: ``present`` when the
    path exists, ``ok`` when it is present and holds at least one byte.

    Each input's own files are listed (a binary-file scan that reads no file
    content); nothing else in the folder is touched."""
    rows = []
    for name in names:
        path = f"{folder.rstrip('/')}/{name}{suffix}"
        try:
            listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            size = listing.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
            rows.append((name, True, int(size) > 0))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            rows.append((name, False, False))
    return spark.createDataFrame(rows, "input_name string, present boolean, ok boolean")


def schema_drift(actual: Mapping[str, Sequence[str]], expected: Mapping[str, Sequence[str]],
                 spark: SparkSession) -> DataFrame:
    """Per dataset, expected columns missing from the actual schema (expected
    order) and actual columns not expected (schema order)."""
    rows = [(name, list(expected[name]), list(actual[name])) for name in expected]
    df = spark.createDataFrame(rows, "dataset_name string, expected array<string>, actual array<string>")
    return df.select("dataset_name",
                     F.array_except("expected", "actual").alias("missing_columns"),
                     F.array_except("actual", "expected").alias("unexpected_columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: Spark type name, null count, exact distinct count of
    non-null values, and minimum and maximum (in the column's own order)
    rendered as text.

    Nulls, minimum and maximum come from one pass over the table. Each column's
    distinct values are counted apart from the others, so that a task holds
    values of one column only, each once, and a columnar table is still read
    about once. ``df`` should therefore be a stored table."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    one = df.agg(*aggs)
    rendered = []
    for i, f in enumerate(fields):
        lo = _render_value(F.col(f"lo{i}"), f.dataType)
        hi = _render_value(F.col(f"hi{i}"), f.dataType)
        values = df.select(F.col(f"`{f.name}`").alias("value")).where(F.col("value").isNotNull()).distinct()
        rendered.append(F.struct(F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f"n{i}").cast("bigint").alias("null_count"),
                                 values.agg(F.count("*")).scalar().alias("distinct_count"),
                                 lo.alias("min_value"), hi.alias("max_value")))
    return one.select(F.explode(F.array(*rendered)).alias("r")).select("r.*")


def _render_value(c: Column, t) -> Column:
    if isinstance(t, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(t, (TimestampType, TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def reconcile(pairs: Sequence[tuple[str, DataFrame, DataFrame]], spark: SparkSession,
              checksum_cols: Sequence[str] | None = None) -> DataFrame:
    """Compare each ``(name, source, warehouse)`` pair.

    Without ``checksum_cols``: counts only; the checksums repeat the counts.
    With them: an order-independent content checksum per side (the sum, as
    decimal(38,0), of a 60-bit prefix of the MD5 of each row's null-marked,
    length-prefixed encoding), so equal counts with a differing value
    mismatch. ``status`` is OK when counts (and checksums) are equal."""
    parts = []
    for name, src, dw in pairs:
        if checksum_cols:
            s = src.agg(F.count("*").alias("c"), F.sum(row_checksum(checksum_cols)).alias("h"))
            d = dw.agg(F.count("*").alias("c"), F.sum(row_checksum(checksum_cols)).alias("h"))
        else:
            s = src.agg(F.count("*").alias("c")).withColumn("h", F.col("c"))
            d = dw.agg(F.count("*").alias("c")).withColumn("h", F.col("c"))
        both = s.select(F.lit(name).alias("table_name"), F.col("c").alias("source_count"),
                        F.col("h").alias("source_checksum")).join(
            d.select(F.lit(name).alias("table_name"), F.col("c").alias("dw_count"),
                     F.col("h").alias("dw_checksum")), "table_name")
        parts.append(both)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    same = (F.col("source_count") == F.col("dw_count")) & F.col("source_checksum").eqNullSafe(F.col("dw_checksum"))
    return out.withColumn("status", F.when(same, "OK").otherwise("MISMATCH"))


# Keys whose rows share one checksum when two tables are compared.
RANGE_KEYS = 4_096


def locate_differences(source: DataFrame, target: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The keys whose rows differ between two tables with a whole-number ``key``.

    Each side is first summed up in one checksum per range of keys. Only rows in
    ranges whose checksums differ are then compared one by one, so equal tables of
    any size shuffle nothing but the checksums. Returns ``key_id``, ``difference``
    ('missing_in_target', 'missing_in_source' or 'changed') and, for changed
    rows, ``changed_columns``. Nulls are equal to each other."""
    key_range = F.floor(F.col(key) / RANGE_KEYS).alias("_range")

    def summed(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key_range).agg(F.struct(F.count("*"), F.sum(row_checksum([key, *columns]))).alias(name))

    differing = summed(source, "_s").join(summed(target, "_t"), "_range", "full").where(
        ~F.col("_s").eqNullSafe(F.col("_t"))).select("_range")

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, key_range, F.struct(*columns).alias(name)).join(differing, "_range", "left_semi").drop("_range")

    both = rows(source, "_s").join(rows(target, "_t"), key, "full")
    changed = F.filter(F.array(*[F.when(~F.col("_s")[c].eqNullSafe(F.col("_t")[c]), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    missing = F.when(F.col("_t").isNull(), "missing_in_target").when(F.col("_s").isNull(), "missing_in_source")
    return both.select(F.col(key).alias("key_id"), F.coalesce(missing, F.lit("changed")).alias("difference"),
                       F.when(missing.isNull(), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns")).where(
        (F.col("difference") != "changed") | (F.size("changed_columns") > 0))


# Largest counting error of frequent values, as a share of the rows, is about 3.5 divided by this.
TRACKED_VALUES = 16_384


def profile_values(df: DataFrame, share: float = 0.01, points: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """One row per column: ``row_count``, the ``frequent_values`` that at least
    ``share`` of the rows have, with their counts, and for numbers, dates and times
    the values at ``points``, as ``quantiles``.

    All come from mergeable sketches in one pass over the table, whatever the
    number of distinct values. Counts are off by less than 0.03% of the rows and
    quantiles by 0.01%; a value within 0.05% of the limit may or may not be listed."""
    results, rendered = [F.count("*").alias("n")], []
    for i, field in enumerate(df.schema.fields):
        ordered = not isinstance(field.dataType, (StringType, BinaryType, BooleanType))
        results.append(F.expr(f"approx_top_k(`{field.name}`, {int(1 / share) + 20}, {TRACKED_VALUES})").alias(f"top{i}"))
        number = F.col(f"`{field.name}`")
        if isinstance(field.dataType, TimestampNTZType):
            number = F.unix_micros(number.cast("timestamp"))  # percentile_approx takes no times without a zone
        results.append((F.percentile_approx(number, list(points), 10_000) if ordered else F.lit(None)).alias(f"q{i}"))

        def text(value: Column, kind=field.dataType) -> Column:
            if isinstance(kind, (TimestampType, TimestampNTZType)):
                micros = F.pmod(F.unix_micros(value.cast("timestamp")), F.lit(1_000_000))
                return F.concat(F.date_format(value, "yyyy-MM-dd HH:mm:ss."), F.lpad(micros.cast("string"), 6, "0"))
            return value.cast("string")

        quantiles = F.col(f"q{i}")
        if isinstance(field.dataType, TimestampNTZType):
            quantiles = F.transform(quantiles, F.timestamp_micros)
        frequent = F.filter(f"top{i}", lambda v: v["item"].isNotNull() & (v["count"] >= (share - 0.0005) * F.col("n")))
        rendered.append(F.struct(
            F.lit(field.name).alias("column_name"), F.col("n").alias("row_count"),
            F.transform(frequent, lambda v: F.struct(text(v["item"]).alias("value"), v["count"].alias("n_rows"))).alias("frequent_values"),
            (F.transform(quantiles, lambda v: text(v)) if ordered else F.lit(None).cast("array<string>")).alias("quantiles")))
    return df.agg(*results).select(F.explode(F.array(*rendered)).alias("r")).select("r.*")


def row_checksum(cols: Sequence[str]) -> Column:
    """Per-row content hash as decimal(38,0): the first 15 hex digits of the
    MD5 of a null-marked, length-prefixed encoding of ``cols``, so that
    ('a', null) and (null, 'a') differ. Summing it stays far below overflow."""
    parts = []
    for c in cols:
        v = F.col(f"`{c}`").cast("string")
        parts.append(F.when(v.isNull(), F.lit("N")).otherwise(
            F.concat(F.lit("V"), F.length(v).cast("string"), F.lit(":"), v)))
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(38,0)")


def quarantine_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Adds ``reasons``: the names of the broken rules, in rule order (empty
    when the row is clean). Each rule is a predicate true for a broken row.

    The names of broken rules are joined and split again (``concat_ws`` skips
    the unbroken ones), which keeps the step inside generated code; rule names
    must not contain commas."""
    joined = F.concat_ws(",", *[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules])
    reasons = F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))
    return df.withColumn("reasons", reasons)


def missing_feeds(deliveries: DataFrame, senders: DataFrame, periods: DataFrame,
                  keys: Sequence[str]) -> DataFrame:
    """Expected (sender x period) combinations with no delivery.

    ``senders`` and ``periods`` list the expected members; ``deliveries`` has
    the same key columns. Periods are a calendar (at most
    ``MEMBER_LIST_LIMIT`` of them), exploded per sender."""
    from lakeyard.operators.cube import MEMBER_LIST_LIMIT
    period_col = periods.columns[0]
    values = [r[0] for r in periods.limit(MEMBER_LIST_LIMIT + 1).collect()]
    if len(values) > MEMBER_LIST_LIMIT:
        raise ValueError(f"more than {MEMBER_LIST_LIMIT} expected periods")
    expected = senders.withColumn(period_col, F.explode(F.array(*[F.lit(v) for v in values])))
    return expected.join(deliveries.select(*keys).distinct(), list(keys), "left_anti")
