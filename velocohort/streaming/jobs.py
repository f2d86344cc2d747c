"""Streaming ingest and maintenance jobs.

* :func:`start_trip_ingest`  file stream -> day-partitioned trip log (Spark's exactly-once file sink)
* :func:`start_line_parse`   landing lines -> typed rows, quarantine, per-file counts
* :func:`start_trip_maintenance` trip stream -> any of: first-seen registry, daily summary,
  final retention table, strict cohort rates; a batch writes only the rows it changes

Late rows are never dropped: there is no watermark, because a trip filed days
late must still update its day's groups and may lower its rider's first-seen
time, which revises flags on earlier days. Of what is stored, a batch uses the hash buckets
of its riders and the days of its trips. Of the retention table, it writes the summary rows of
its own trips and those rows of earlier days whose flags it changes.

Flags and rates ask for rides at an age of at most seven days, and a rider's age on a ride
only grows when an earlier first ride turns up. So rides at a higher age are never stored
as spans, however long their riders' history is. A rider's first ride has age zero, so the
spans always tell when it was, and no other record of it is kept for flags and rates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from velocohort.functions.time import age_days, utc_date
from velocohort.operators import rates as rate_ops
from velocohort.operators.retention import (
    attach_flags,
    flags,
    returners,
    rider_day_spans,
    span_ages,
)
from velocohort.sources import files, landing, tables
from velocohort.sources import trips as trip_src
from velocohort.sources.schemas import DAILY, HORIZONS, KEYS, PARTITION_COL, REGISTRY, RETENTION, TRIP_RECORD
from velocohort.sources.together import together
from velocohort.streaming import state

DAILY_KEY = [PARTITION_COL, *KEYS]
OUTPUTS = ("registry", "daily", "retention", "rates")
#: Outputs that are made from each kind of state; a stream keeps no state that its outputs never read.
FROM_FIRST_SEEN = {"registry", "retention", "rates"}
FROM_SPANS = {"retention", "rates"}
FROM_DAILY = {"daily", "retention"}

FIRST_PARTIAL = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("first_seen", T.TimestampType())]
)
SPAN_PARTIAL = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField(PARTITION_COL, T.DateType()),
        T.StructField("tb", T.LongType()),
        T.StructField("min_t", T.TimestampType()),
        T.StructField("max_t", T.TimestampType()),
    ]
)
#: Summary rows with the sums behind their means, to which later trips are added.
DAILY_TOTALS = T.StructType([*DAILY.fields, T.StructField("dur_sum", T.DoubleType()), T.StructField("dur_n", T.LongType())])
SEEN = T.StructType([T.StructField("last_day", T.DateType())])
RATES = T.StructType(
    [
        T.StructField("cohort_date", T.DateType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("cohort_size", T.LongType()),
        T.StructField("retained_users", T.LongType()),
        T.StructField("retention_rate", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class StreamTables:
    """Folders of one streaming deployment (state partials, outputs, checkpoints)."""

    root: str
    fmt: str = "parquet"
    buckets: int = 64

    def _p(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    @property
    def first_partials(self) -> str:
        return self._p("state", "first_seen")

    @property
    def span_partials(self) -> str:
        return self._p("state", "spans")

    @property
    def daily_partials(self) -> str:
        """The daily summary table, which is also the state that it is kept up from."""
        return self._p("daily_summary")

    @property
    def seen_days(self) -> str:
        return self._p("state", "seen")

    @property
    def cohort_status(self) -> str:
        return self._p("state", "cohort_status")

    @property
    def trips(self) -> str:
        return self._p("trips")

    @property
    def landed(self) -> str:
        return self._p("landing", "trips")

    @property
    def quarantine(self) -> str:
        return self._p("landing", "quarantine")

    @property
    def line_counts(self) -> str:
        return self._p("landing", "counts")

    def output(self, name: str) -> str:
        return self._p(name)

    def checkpoint(self, name: str) -> str:
        return self._p("_checkpoints", name)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


# --- ingest -----------------------------------------------------------------


def start_trip_ingest(records: DataFrame, st: StreamTables, trigger: dict | None = None) -> StreamingQuery:
    """Append streamed raw records to the trip log, partitioned by start_date."""
    writer = (
        records.select(*TRIP_RECORD.fieldNames())
        .writeStream.format(st.fmt)
        .partitionBy(PARTITION_COL)
        .option("checkpointLocation", st.checkpoint("trip-ingest"))
    )
    return _trigger(writer, trigger).start(st.trips)


def read_ingested(spark: SparkSession, st: StreamTables) -> DataFrame:
    """Scanned trips of everything the ingest stream has committed."""
    if not files.exists(spark, st.trips):
        return trip_src.empty_scan(spark)
    return trip_src.scan(spark.read.schema(TRIP_RECORD).format(st.fmt).load(st.trips))


def _write_batch_partition(df: DataFrame, root: str, batch_id: int, fmt: str) -> None:
    (
        df.withColumn(state.BATCH, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COL, state.BATCH)
        .format(fmt)
        .save(root)
    )


def start_line_parse(lines: DataFrame, st: StreamTables, trigger: dict | None = None) -> StreamingQuery:
    """Parse streamed landing lines; valid rows, quarantine and counts are keyed by batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = landing.tag(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch_partition(landing.valid_trips(tagged), st.landed, batch_id, st.fmt)
            _write_batch_partition(landing.quarantine(tagged), st.quarantine, batch_id, st.fmt)
            _write_batch_partition(landing.line_counts(tagged), st.line_counts, batch_id, st.fmt)
        finally:
            tagged.unpersist()

    writer = lines.writeStream.foreachBatch(process).option(
        "checkpointLocation", st.checkpoint("line-parse")
    )
    return _trigger(writer, trigger).start()


def read_batch_table(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """A batch-keyed table without its batch column."""
    if not files.exists(spark, root):
        return tables.empty(spark, schema)
    full = T.StructType(schema.fields + [T.StructField(state.BATCH, T.LongType())])
    return spark.read.schema(full).format(fmt).load(root).select(*schema.fieldNames())


def read_line_counts(spark: SparkSession, st: StreamTables) -> DataFrame:
    """Valid and quarantined line counts per landed file, summed over batches."""
    schema = T.StructType(
        [
            T.StructField(PARTITION_COL, T.DateType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("valid_lines", T.LongType()),
            T.StructField("quarantined_lines", T.LongType()),
        ]
    )
    return (
        read_batch_table(spark, st.line_counts, schema, st.fmt)
        .groupBy(PARTITION_COL, "file_name")
        .agg(F.sum("valid_lines").alias("valid_lines"), F.sum("quarantined_lines").alias("quarantined_lines"))
    )


# --- maintenance ------------------------------------------------------------


def seed_registry(st: StreamTables, registry: DataFrame, outputs=OUTPUTS) -> None:
    """Start from an existing registry: its rows become the partial of batch -1 and,
    folded, the first contents of the registry table (all writes are idempotent).

    ``outputs`` are those that the stream will keep; others are not started.
    """
    spark = registry.sparkSession
    if not FROM_FIRST_SEEN & set(outputs):
        return
    seed = registry.select("user_id", F.col("first_timestamp").alias("first_seen"))
    state.write_partial(seed, st.first_partials, -1, st.buckets, st.fmt)
    folded = _first_seen_of(spark, st, None, before=0)
    if "registry" in outputs:
        named = folded.withColumnRenamed("first_seen", "first_timestamp")
        state.write_partial(named, st.output("registry"), -1, st.buckets, st.fmt)
    if "rates" in outputs:
        no_trips = tables.empty(spark, SPAN_PARTIAL)
        status = rate_ops.cohort_status(no_trips, _known(folded))
        state.write_partial(status, st.cohort_status, -1, st.buckets, st.fmt)


def _first_seen_of(spark, st, touched, before: int | None = None) -> DataFrame:
    """Folded first-seen of the riders in the ``touched`` buckets; ``before`` keeps batches below it."""
    parts = state.read_partials(spark, st.first_partials, FIRST_PARTIAL, st.fmt, touched, before)
    spans = state.read_partials(spark, st.span_partials, SPAN_PARTIAL, st.fmt, touched, before)
    seen = parts.select("user_id", "first_seen").unionByName(spans.select("user_id", F.col("min_t").alias("first_seen")))
    return seen.groupBy("user_id").agg(F.min("first_seen").alias("first_seen"))


def _known(first_seen: DataFrame) -> DataFrame:
    return first_seen.where(F.col("user_id").isNotNull() & F.col("first_seen").isNotNull())


def _fold_first(df: DataFrame) -> DataFrame:
    return df.groupBy(state.BUCKET, "user_id").agg(F.min("first_seen").alias("first_seen"))


def _fold_spans(df: DataFrame) -> DataFrame:
    return df.groupBy(state.BUCKET, "user_id", PARTITION_COL, "tb").agg(
        F.min("min_t").alias("min_t"), F.max("max_t").alias("max_t")
    )


def compact_state(spark: SparkSession, st: StreamTables, upto: int, made: state.Superseded | None = None) -> None:
    """Fold every table up to batch ``upto`` so later reads skip the folded batches.

    ``made`` knows the folders of this run; those that no reader needs any more are removed.
    """
    made = made or state.Superseded()

    def fold_table(root: str, schema: T.StructType, fold, by: str = state.BUCKET) -> None:
        if files.child_dirs(spark, root) == [f"{state.BATCH}=-1"]:
            return  # Only the registry that the stream started from: there is nothing to fold it with.
        made.will_compact(spark, root, upto)
        state.compact(spark, root, schema, fold, upto, st.fmt, by)
        made.clear(spark, root)

    found = (
        (st.first_partials, FIRST_PARTIAL, _fold_first),
        (st.span_partials, SPAN_PARTIAL, _fold_spans),
        (st.daily_partials, DAILY_TOTALS, partial(state.newest, key=DAILY_KEY), PARTITION_COL),
        (st.output("registry"), REGISTRY, partial(state.newest, key=["user_id"])),
        (st.output("retention"), RETENTION, partial(state.newest, key=DAILY_KEY), PARTITION_COL),
        (st.cohort_status, rate_ops.COHORT_STATUS, partial(state.newest, key=["user_id"])),
    )
    together(spark, *[partial(fold_table, *table) for table in found if files.exists(spark, table[0])])


class TripBatchMaintainer:
    """``foreachBatch`` body: write the batch's partials, then the changed rows of the chosen outputs.

    Every ``compact_every`` batches the partial tables are folded into a new
    compacted version, so per-batch reads stay bounded by the live state, and what
    this run wrote earlier is removed as soon as no reader needs it.
    """

    def __init__(self, st: StreamTables, outputs=OUTPUTS, compact_every: int = 50):
        bad = set(outputs) - set(OUTPUTS)
        if bad:
            raise ValueError(f"unknown outputs {sorted(bad)}; known: {OUTPUTS}")
        self.st = st
        self.outputs = tuple(outputs)
        self.compact_every = compact_every
        self.made = state.Superseded()

    def _write(self, rows: DataFrame, root: str, batch_id: int) -> None:
        self.made.will_write(rows.sparkSession, root, batch_id)
        state.write_partial(rows, root, batch_id, self.st.buckets, self.st.fmt)

    def _write_by_day(self, rows: DataFrame, root: str, batch_id: int) -> None:
        self.made.will_write(rows.sparkSession, root, batch_id)
        state.write_by_day(rows, root, batch_id, self.st.fmt)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        st, spark, outputs = self.st, batch.sparkSession, set(self.outputs)
        trips = trip_src.scan(batch)
        # What is held below is small: Spark may join its partitions, as it does for other results.
        spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True)
        held = []
        if outputs != {"daily"}:  # The summary alone reads the trips once and needs no parsed time.
            held.append(trips.persist(StorageLevel.MEMORY_AND_DISK))
        try:
            bucket = state.bucket_of("user_id", st.buckets)
            days, touched = trips.agg(F.collect_set(PARTITION_COL), F.collect_set(bucket)).first()
            makers = [partial(self._update_daily, trips, days, batch_id)] if FROM_DAILY & outputs else []
            if FROM_FIRST_SEEN & outputs:
                # What is stored is looked up before anything is written beside it.
                stored = state.read_partials(spark, st.span_partials, SPAN_PARTIAL, st.fmt, touched, batch_id)
                riders = self._riders(trips, _first_seen_of(spark, st, touched, batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
                held.append(riders)
            if FROM_SPANS & outputs:
                aged = rider_day_spans(trips, keep_bucket=True).join(_known(riders), "user_id")
                own = aged.where(age_days("min_t", "first_seen") <= max(HORIZONS)).persist(StorageLevel.MEMORY_AND_DISK)
                held.append(own)
                makers.append(partial(self._write, own.select(*SPAN_PARTIAL.fieldNames()), st.span_partials, batch_id))
            if "registry" in outputs:
                for root, first in ((st.first_partials, "first_seen"), (st.output("registry"), "first_timestamp")):
                    makers.append(partial(self._write, riders.select("user_id", F.col("first_seen").alias(first)), root, batch_id))
            if "rates" in outputs:
                makers.append(partial(self._update_rates, stored, own, batch_id))
                last_day = spark.range(1).select(F.lit(max(days, default=None)).cast("date").alias("last_day"))
                makers.append(partial(_write_batch_table, last_day, st.seen_days, batch_id, st.fmt))
            if "retention" in outputs:
                flagged = self._changed_flags(stored, own, riders).persist(StorageLevel.MEMORY_AND_DISK)
                held.append(flagged)
                revised = flagged.where("changed").select("user_id", PARTITION_COL)
                makers.append(revised.agg(F.collect_set(PARTITION_COL)).first)
            made = together(spark, *makers)
            if "retention" in outputs:
                self._update_retention(flagged, revised, made[-1][0], batch_id)
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                compact_state(spark, st, batch_id, self.made)
        finally:
            for df in held:
                df.unpersist()

    def _update_daily(self, trips: DataFrame, days: list, batch_id: int) -> None:
        """Add the batch's trips, filed on ``days``, to the summary rows of their groups.

        Rows from before the batch come from earlier batches only, so a replay counts nothing twice.
        """
        st, spark = self.st, trips.sparkSession
        stored = state.read_partials(spark, st.daily_partials, DAILY_TOTALS, st.fmt, days, batch_id, PARTITION_COL)
        both = trips.select(*DAILY_KEY, "duration_sec").unionByName(
            stored.select(*DAILY_KEY, "dur_sum", "dur_n", state.BATCH), allowMissingColumns=True
        )
        groups = both.groupBy(*DAILY_KEY).agg(
            F.max(F.col(state.BATCH).isNull()).alias("rode"),
            (F.coalesce(F.max_by("dur_sum", state.BATCH), F.lit(0.0)) + F.coalesce(F.sum("duration_sec"), F.lit(0.0))).alias("dur_sum"),
            (F.coalesce(F.max_by("dur_n", state.BATCH), F.lit(0)) + F.count("duration_sec")).alias("dur_n"),
        )
        mean = F.when(F.col("dur_n") > 0, F.col("dur_sum") / F.col("dur_n"))
        rows = groups.where("rode").withColumn("avg_duration_sec", mean).select(*DAILY_TOTALS.fieldNames())
        self._write_by_day(rows, st.daily_partials, batch_id)

    def _riders(self, trips: DataFrame, old: DataFrame) -> DataFrame:
        """The batch's riders with their first-seen times before the batch (``old_first``) and after it."""
        own = trips.groupBy("user_id").agg(F.min("start_timestamp").alias("own_first"))
        known = old.select(F.col("user_id").alias("known"), F.col("first_seen").alias("old_first"))
        return own.join(known, F.col("user_id").eqNullSafe(F.col("known")), "left").select(
            "user_id", "old_first", F.least("own_first", "old_first").alias("first_seen")
        )

    def _changed_flags(self, stored: DataFrame, own: DataFrame, riders: DataFrame) -> DataFrame:
        """Flags of the batch's riders by day, and whether the batch ``changed`` them.

        Flags before the batch come from earlier batches only, so a replay finds the same rows.
        """
        spans = stored.select(*SPAN_PARTIAL.fieldNames())
        every = spans.unionByName(own.select(spans.columns))
        now = flags(returners(span_ages(every, _known(riders.select("user_id", "first_seen")))))
        was = flags(returners(span_ages(spans, _known(riders.select("user_id", F.col("old_first").alias("first_seen"))))))
        names = [f"retention_{n}" for n in HORIZONS]
        both = now.withColumn("sign", F.lit(1)).unionByName(was.withColumn("sign", F.lit(-1)))
        changed = F.greatest(*[F.abs(F.sum(F.col(c) * F.col("sign"))) for c in names]) > 0
        return both.groupBy("user_id", PARTITION_COL).agg(
            *[F.max(F.when(F.col("sign") == 1, F.col(c)).otherwise(0)).alias(c) for c in names], changed.alias("changed")
        )

    def _update_retention(self, flagged: DataFrame, revised: DataFrame, days: list, batch_id: int) -> None:
        """Write the summary rows of the batch's own trips, and those of the riders' ``revised`` days."""
        st, spark = self.st, flagged.sparkSession
        former = state.read_partials(spark, st.daily_partials, DAILY, st.fmt, days, batch_id, PARTITION_COL)
        rows = state.read_batch(spark, st.daily_partials, DAILY, batch_id, st.fmt, PARTITION_COL).unionByName(
            former.join(revised, ["user_id", PARTITION_COL], "left_semi").select(former.columns)
        )
        final = attach_flags(state.newest(rows, DAILY_KEY), flagged).select(*RETENTION.fieldNames())
        self._write_by_day(final, st.output("retention"), batch_id)

    def _update_rates(self, stored: DataFrame, own: DataFrame, batch_id: int) -> None:
        """Refresh cohort status of the riders this batch can change, as rows of this batch.

        A rider's strict status changes only when their first-seen time moves
        (or becomes known), or when a batch trip is filed exactly 1, 3 or 7 days
        after their cohort date. Only those riders are recomputed and written. Old first-seen times come
        from partials of earlier batches, so a replayed batch does the same work.
        Counts do not depend on the latest day; the rate is derived when read.
        """
        lag = F.datediff(F.col(PARTITION_COL), utc_date("first_seen"))
        moved = F.col("old_first").isNull() | (F.col("old_first") != F.col("first_seen"))
        changed = own.where(moved | lag.isin(list(HORIZONS))).select("user_id", "first_seen").distinct()
        spans = stored.select(*SPAN_PARTIAL.fieldNames()).unionByName(own.select(*SPAN_PARTIAL.fieldNames()))
        self._write(rate_ops.cohort_status(spans, changed), self.st.cohort_status, batch_id)


def _write_batch_table(df: DataFrame, root: str, batch_id: int, fmt: str) -> None:
    (
        df.withColumn(state.BATCH, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(state.BATCH)
        .format(fmt)
        .save(root)
    )


def start_trip_maintenance(
    records: DataFrame,
    st: StreamTables,
    outputs=OUTPUTS,
    trigger: dict | None = None,
    name: str = "trip-maintenance",
    compact_every: int = 50,
) -> StreamingQuery:
    """Run :class:`TripBatchMaintainer` over a trip record stream."""
    writer = records.writeStream.foreachBatch(TripBatchMaintainer(st, outputs, compact_every)).option(
        "checkpointLocation", st.checkpoint(name)
    )
    return _trigger(writer, trigger).start()


def read_registry(spark: SparkSession, st: StreamTables) -> DataFrame:
    """The streamed first-seen registry table."""
    return state.read_table(spark, st.output("registry"), REGISTRY, ["user_id"], st.fmt)


def read_daily(spark: SparkSession, st: StreamTables) -> DataFrame:
    """The streamed daily summary table."""
    return state.read_table(spark, st.daily_partials, DAILY, DAILY_KEY, st.fmt, PARTITION_COL)


def read_retention(spark: SparkSession, st: StreamTables) -> DataFrame:
    """The streamed final retention table."""
    return state.read_table(spark, st.output("retention"), RETENTION, DAILY_KEY, st.fmt, PARTITION_COL)


def read_rates(spark: SparkSession, st: StreamTables) -> DataFrame:
    """Strict cohort rates as of the latest filed day the stream has seen."""
    status = state.read_table(spark, st.cohort_status, rate_ops.COHORT_STATUS, ["user_id"], st.fmt)
    counts = rate_ops.counts_from_status(status)
    as_of = read_batch_table(spark, st.seen_days, SEEN, st.fmt).agg(F.max("last_day")).first()[0]
    return rate_ops.rates_from_counts(counts, "strict", as_of).select(*RATES.fieldNames())
