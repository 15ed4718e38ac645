"""Structured Streaming jobs over the rating event feed.

Every job reads the events table as a file stream, processes micro-batches
with an idempotent sink (see ``streaming.store``) and keeps its progress in a
checkpoint folder below the shared storage folder, so a stopped job resumes
where it left off and a replayed batch changes nothing.  Jobs run with an
``availableNow`` trigger: they process everything present, then stop, and the
function returns the table the stream maintains.

Re-deliveries are removed against a durable log of seen events rather than
against in-memory state, so arrival order, batch boundaries and copies far
apart in the feed never change the result.  A re-delivered event repeats its
whole row, ``ingested_at`` included, so a batch only has to be checked
against logged events from the same ``ingested_at`` span; the log is written
sorted by it, and Parquet statistics skip the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from neighborly.functions.scores import cosine
from neighborly.functions.time import utc_midnight
from neighborly.operators.current import combine_current, current_ratings, is_valid_event
from neighborly.operators.neighbors import target_candidates, thresholded, top_k
from neighborly.operators.pairs import MOMENT_COLUMNS, anchored_co_ratings, moment_changes, pair_moments
from neighborly.session import state_root
from neighborly.sources.feeds import is_folder, state_location
from neighborly.sources.tables import committed_versions
from neighborly.streaming.store import (
    _batch_of,
    append_part,
    committed_parts,
    latest_batch_version,
    publish_batch_version,
    read_latest,
    read_log,
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("n_events", T.LongType()),
    ]
)
LATE_AFTER = "24 hours"
LATE_AFTER_SECONDS = 24 * 3600
# How far behind the newest event the stream keeps window state open.
# On-time events are at most a day old on arrival; the rest is slack for
# files that only roughly follow arrival order.
WATERMARK_DELAY = "3 days"


def event_stream(
    spark: SparkSession, folder: str, name: str = "ratings", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The events table as a stream (declared schema, files in arrival order).

    The table is one file or, as large feeds are, a folder of files.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if not is_folder(spark, path):
        path, reader = folder, reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _home(spark: SparkSession, folder: str, job: str) -> str:
    return state_location(spark, f"{state_root(spark)}/streams/{job}", f"{folder.rstrip('/')}/ratings.parquet")


def run_until_caught_up(
    stream: DataFrame, home: str, process: Callable[[DataFrame, int], None], mode: str = "append"
) -> None:
    """Run ``process`` on every micro-batch of what is available, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .outputMode(mode)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _lag_seconds() -> F.Column:
    return (F.unix_micros("ingested_at") - F.unix_micros("rated_at")).cast("double") / 1e6


def _counted(stream: DataFrame) -> DataFrame:
    """Valid events that arrived at most a day after they happened."""
    return stream.where(is_valid_event() & (_lag_seconds() <= LATE_AFTER_SECONDS))


# --- append logs of distinct events ---------------------------------------------------------


def _dedup_into_log(log: str, schema: T.StructType) -> Callable[[DataFrame, int], None]:
    """Append a batch's events not logged before (copies share ``ingested_at``)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in committed_parts(spark, log):
            return
        batch = batch.persist()
        lo, hi = batch.agg(F.min("ingested_at"), F.max("ingested_at")).collect()[0]
        seen = read_log(spark, log, schema, before=batch_id)
        if lo is not None:
            seen = seen.where(F.col("ingested_at").between(lo, hi))
        fresh = (
            batch.dropDuplicates(["event_id"])
            .join(seen.select("event_id"), "event_id", "left_anti")
            .sortWithinPartitions("ingested_at")
        )
        append_part(fresh, log, batch_id)
        batch.unpersist()

    return process


def stream_dedup_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pass each event on exactly once, dropping re-deliveries."""
    home = _home(spark, folder, "dedup_events")
    log = f"{home}/events"
    run_until_caught_up(event_stream(spark, folder), home, _dedup_into_log(log, EVENT_SCHEMA))
    return read_log(spark, log, EVENT_SCHEMA)


LATE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("lag_s", T.DoubleType()),
    ]
)


def stream_late_events_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route events arriving more than a day after they happened to a side table."""
    home = _home(spark, folder, "late_events")
    log = f"{home}/late_events"
    late = (
        event_stream(spark, folder)
        .where(F.col("rated_at").isNotNull())
        .select("event_id", "user_id", "item_id", "rated_at", "ingested_at", _lag_seconds().alias("lag_s"))
        .where(F.col("lag_s") > LATE_AFTER_SECONDS)
    )
    run_until_caught_up(late, home, _dedup_into_log(log, LATE_SCHEMA))
    return read_log(spark, log, LATE_SCHEMA)


# --- current ratings and what depends on them -------------------------------------------------

VALID_SCHEMA = EVENT_SCHEMA


def _version_at(spark: SparkSession, table: str, batch_id: int) -> str | None:
    versions = [v for v in committed_versions(spark, table) if "-batch" in v]
    same = sorted(v for v in versions if _batch_of(v, "-batch") == batch_id)
    return same[0] if same else None


# Largest set of users with new events whose filter is broadcast to a scan.
MAX_BROADCAST_USERS = 1_000_000


class MergeOnReadTable:
    """A stored table kept as a compacted base plus one part per micro-batch.

    ``fold`` turns any union of base and parts into the table (a grouped
    aggregation whose result does not depend on how rows were split into
    parts).  A batch appends one part keyed by its id, so it writes work in
    proportion to itself, never a copy of the table; every ``compact_every``
    batches the fold is written as a new base that records the last batch it
    covers.  Replays and restarts find their parts committed and change
    nothing.  Where no part has a key twice, ``fold_one`` may read a single one
    at less cost.
    """

    def __init__(
        self,
        path: str,
        schema: T.StructType,
        fold: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
        fold_one: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.parts = f"{path}/parts"
        self.base = f"{path}/base"
        self.schema = schema
        self.fold = fold
        self.fold_one = fold_one or fold
        self.compact_every = compact_every

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        return batch_id in committed_parts(spark, self.parts)

    def append(self, df: DataFrame, batch_id: int) -> None:
        append_part(df.select(*self.schema.fieldNames()), self.parts, batch_id)

    def pieces(self, spark: SparkSession, upto: int | None = None) -> list[str]:
        """Where the base and the later parts up to ``upto`` lie."""
        base = latest_batch_version(spark, self.base)
        covered, found = -1, []
        if base is not None and (upto is None or base[0] <= upto):
            covered, found = base[0], [base[1]]
        parts = sorted(committed_parts(spark, self.parts).items())
        return found + [path for batch, path in parts if batch > covered and (upto is None or batch <= upto)]

    def rows(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Their unfolded rows."""
        pieces = self.pieces(spark, upto)
        return spark.read.schema(self.schema).parquet(*pieces) if pieces else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        fold = self.fold_one if len(self.pieces(spark, upto)) == 1 else self.fold
        return fold(self.rows(spark, upto))

    def maybe_compact(self, spark: SparkSession, batch_id: int) -> None:
        if (batch_id + 1) % self.compact_every:
            return
        base = latest_batch_version(spark, self.base)
        if base is None or base[0] < batch_id:
            publish_batch_version(self.read(spark, batch_id), self.base, batch_id)


def _only_users(rows: DataFrame, users: DataFrame, n_users: int) -> DataFrame:
    side = F.broadcast(users) if n_users <= MAX_BROADCAST_USERS else users
    return rows.join(side, "user_id", "left_semi")


class CurrentRatingsSink:
    """Upserts each batch's new valid events into merge-on-read current ratings.

    Step 1 appends the batch's valid events not seen in earlier batches to a
    log; step 2 appends their partial current ratings as the batch's part.
    Dependent tables (``after``) then get, for the users with new events
    only, their current ratings before and after the batch: the unfolded
    rows are filtered to those users first, so only their rows are folded.
    Every step is skipped when its output for the batch is already committed.
    """

    def __init__(self, home: str, after=None, compact_every: int = 16):
        self.seen = f"{home}/valid_events"
        self.current = MergeOnReadTable(f"{home}/current_ratings", CURRENT_SCHEMA, combine_current, compact_every)
        self.after = after or []

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        return self.current.read(spark, upto)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = batch.where(is_valid_event()).select(*VALID_SCHEMA.fieldNames())
        _dedup_into_log(self.seen, VALID_SCHEMA)(valid, batch_id)
        fresh = spark.read.schema(VALID_SCHEMA).parquet(committed_parts(spark, self.seen)[batch_id])
        if not self.current.has(spark, batch_id):
            self.current.append(current_ratings(fresh), batch_id)
        if self.after:
            users = fresh.select("user_id").distinct().checkpoint()
            n_users = users.count()
            before = combine_current(_only_users(self.current.rows(spark, batch_id - 1), users, n_users))
            now = combine_current(_only_users(self.current.rows(spark, batch_id), users, n_users))
            for step in self.after:
                step(spark, batch_id, before, now)
        self.current.maybe_compact(spark, batch_id)


def stream_current_ratings_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the current ratings up to date by upserting each micro-batch.

    The stored table is merge-on-read (see :class:`MergeOnReadTable`).
    """
    home = _home(spark, folder, "current_ratings")
    sink = CurrentRatingsSink(home)
    run_until_caught_up(event_stream(spark, folder), home, sink)
    return sink.read(spark)


MEANS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("n_ratings", T.LongType()),
        T.StructField("mean_rating", T.DoubleType()),
    ]
)
USER_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("s", T.DoubleType()),
    ]
)


def _fold_user_sums(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("user_id")
        .agg(F.sum("n").cast("bigint").alias("n"), F.sum("s").alias("s"))
        .where(F.col("n") > 0)
    )


def _user_sums(cur: DataFrame, sign: int) -> DataFrame:
    return cur.groupBy("user_id").agg(
        (F.count(F.lit(1)) * sign).cast("bigint").alias("n"), (F.sum("rating") * sign).alias("s")
    )


def stream_user_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each user's mean current rating as events stream in.

    Per batch, the users with new events add the change of their rating
    count and sum (after minus before) as one part; means are the folded
    sums divided.
    """
    home = _home(spark, folder, "user_means")
    sums = MergeOnReadTable(f"{home}/user_sums", USER_SUMS_SCHEMA, _fold_user_sums)

    def step(spark, batch_id, before, now):
        if not sums.has(spark, batch_id):
            sums.append(_user_sums(now, 1).unionByName(_user_sums(before, -1)), batch_id)
        sums.maybe_compact(spark, batch_id)

    sink = CurrentRatingsSink(home, after=[step])
    run_until_caught_up(event_stream(spark, folder), home, sink)
    return sums.read(spark).select(
        "user_id", F.col("n").alias("n_ratings"), (F.col("s") / F.col("n")).alias("mean_rating")
    )


MOMENTS_SCHEMA = T.StructType(
    [T.StructField("item_a", T.LongType()), T.StructField("item_b", T.LongType())]
    + [T.StructField("support", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in MOMENT_COLUMNS if c != "support"]
)


def _fold_moments(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("item_a", "item_b")
        .agg(*[F.sum(c).alias(c) for c in MOMENT_COLUMNS])
        .withColumn("support", F.col("support").cast("bigint"))
        .where(F.col("support") > 0)
    )


def _moments_step(table: MergeOnReadTable, changes: Callable[[DataFrame, DataFrame], DataFrame]):
    """Add what the pair sums of users with new events change by."""

    def step(spark, batch_id, before, now):
        if not table.has(spark, batch_id):
            table.append(changes(before, now), batch_id)
        table.maybe_compact(spark, batch_id)

    return step


def stream_pair_moments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain co-rating sums of every pair, retracting superseded ratings."""
    home = _home(spark, folder, "pair_moments")
    table = MergeOnReadTable(
        f"{home}/pair_moments", MOMENTS_SCHEMA, _fold_moments, fold_one=lambda rows: rows.where(F.col("support") > 0)
    )

    def changes(before: DataFrame, now: DataFrame) -> DataFrame:
        return moment_changes(*(rows.select("user_id", "item_id", "rating") for rows in (before, now)))

    step = _moments_step(table, changes)
    sink = CurrentRatingsSink(home, after=[step])
    run_until_caught_up(event_stream(spark, folder), home, sink)
    return table.read(spark)


NEIGHBOR_SCHEMA = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("sim_rank", T.IntegerType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("support", T.LongType()),
    ]
)


def stream_target_neighbors_job(
    spark: SparkSession,
    folder: str,
    target: int = 50,
    min_score: float = 0.5,
    min_support: int = 10,
    k: int = 10,
) -> DataFrame:
    """Keep the target's top-k cosine neighbours current as ratings stream in.

    Only the target's pairs are maintained (anchored join over the users with
    new events); after each batch the top-k list is republished.
    """
    home = _home(spark, folder, f"target_neighbors_{target}")
    moments = MergeOnReadTable(f"{home}/target_moments", MOMENTS_SCHEMA, _fold_moments)
    published = f"{home}/top_neighbors"

    def changes(before: DataFrame, now: DataFrame) -> DataFrame:
        old, new = (pair_moments(anchored_co_ratings(cur, target)) for cur in (before, now))
        return new.unionByName(old.select("item_a", "item_b", *[(-F.col(c)).alias(c) for c in MOMENT_COLUMNS]))

    def publish_top(spark, batch_id, before, now):
        if _version_at(spark, published, batch_id) is not None:
            return
        m = moments.read(spark, batch_id)
        sims = m.select("item_a", "item_b", cosine("sum_xy", "sum_xx", "sum_yy").alias("score"), "support")
        top = top_k(thresholded(target_candidates(sims, target), min_score, min_support), k)
        publish_batch_version(top, published, batch_id)

    sink = CurrentRatingsSink(home, after=[_moments_step(moments, changes), publish_top])
    run_until_caught_up(event_stream(spark, folder), home, sink)
    return read_latest(spark, published, NEIGHBOR_SCHEMA)


# --- windowed counts ------------------------------------------------------------------------


def _upsert_windows(table: str, keys: list[str], schema: T.StructType):
    """Replace the stored rows of the windows a batch updated."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = latest_batch_version(spark, table)
        if latest is not None and latest[0] >= batch_id:
            return
        # Read twice below, and each reading would run the stateful stages again.
        updated = batch.select(*schema.fieldNames()).persist()
        rows = updated
        if latest is not None:
            old = spark.read.schema(schema).parquet(latest[1]).join(updated.select(*keys), keys, "left_anti")
            rows = old.unionByName(updated)
        publish_batch_version(rows, table, batch_id)
        updated.unpersist()

    return process


DAILY_KEYS = ["item_id", "window_start", "seen_day"]
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("seen_day", T.TimestampType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("total", T.DoubleType()),
    ]
)


def _daily_counts(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Counted events per movie and UTC day of rating: item_id, window_start, n_events and total.

    The watermark follows the earlier of rating and arrival time.  A rating
    dated in the future therefore can't close the days of others, and counts
    in its own day all the same.
    """
    home = _home(spark, folder, job)
    table = f"{home}/daily_counts"
    counts = (
        _counted(event_stream(spark, folder))
        .withColumn("seen_at", F.least("rated_at", "ingested_at"))
        .withWatermark("seen_at", WATERMARK_DELAY)
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy(F.window("seen_at", "1 day").alias("w"), utc_midnight("rated_at").alias("window_start"), "item_id")
        .agg(F.count(F.lit(1)).alias("n_events"), F.sum("rating").alias("total"))
        .select("item_id", "window_start", F.col("w.start").alias("seen_day"), "n_events", "total")
    )
    run_until_caught_up(counts, home, _upsert_windows(table, DAILY_KEYS, DAILY_SCHEMA), "update")
    return (
        read_latest(spark, table, DAILY_SCHEMA)
        .groupBy("item_id", "window_start")
        .agg(F.sum("n_events").alias("n_events"), F.sum("total").alias("total"))
    )


def stream_item_daily_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts per movie; events over a day late never count.

    Window state closes once the watermark passes, so state stays bounded.
    """
    return _daily_counts(spark, folder, "item_daily_counts").select(
        "item_id", "window_start", "n_events", (F.col("total") / F.col("n_events")).alias("mean_rating")
    )


def stream_trending_items_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per sliding week (starting every UTC midnight), the k most-rated movies.

    A week's counts are the sums of its seven days, so the stream keeps days only.
    """
    day = F.explode(F.sequence(F.lit(0), F.lit(6)))
    weekly = (
        _daily_counts(spark, folder, "trending_items")
        .withColumn("back", day)
        .groupBy((F.col("window_start") - F.make_dt_interval("back")).alias("window_start"), "item_id")
        .agg(F.sum("n_events").alias("n_events"))
    )
    order = Window.partitionBy("window_start").orderBy(F.col("n_events").desc(), F.col("item_id").asc())
    return (
        weekly.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("window_start", "rank", "item_id", "n_events")
    )


# --- sessions -------------------------------------------------------------------------------

SESSION_GAP_SECONDS = 30 * 60


def sessions(counted: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Group each user's events into sessions split by gaps above ``gap_seconds``.

    Time is cut into slots of ``gap_seconds``.  Two events in one slot are at
    most one gap apart, so a slot never splits a session; per (user, slot) a
    plain aggregation (combined map-side) keeps first and last time and the
    count.  Only these slot summaries are ordered per user, and their number
    is bounded by the user's active time span, not by the number of events,
    so a user holding a large share of all events is still spread over many
    tasks.  Distinct items are counted by joining events back to their slot's
    session.
    """
    us = F.unix_micros("rated_at")
    slot_us = gap_seconds * 1_000_000
    ev = counted.select("user_id", "item_id", us.alias("us"), F.floor(us / F.lit(slot_us)).alias("slot"))
    slots = ev.groupBy("user_id", "slot").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count(F.lit(1)).alias("n")
    )
    by_time = Window.partitionBy("user_id").orderBy("first_us")
    starts = F.coalesce((F.col("first_us") - F.lag("last_us").over(by_time)) > slot_us, F.lit(True))
    numbered = slots.withColumn("new", starts.cast("int")).withColumn(
        "session", F.sum("new").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    summary = numbered.groupBy("user_id", "session").agg(
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.sum("n").alias("n_events"),
    )
    items = (
        ev.join(numbered.select("user_id", "slot", "session"), ["user_id", "slot"])
        .select("user_id", "session", "item_id")
        .distinct()
        .groupBy("user_id", "session")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )
    return summary.join(items, ["user_id", "session"]).select(
        "user_id",
        F.timestamp_micros("first_us").alias("session_start"),
        F.timestamp_micros("last_us").alias("session_last"),
        F.col("n_events").cast("bigint").alias("n_events"),
        "n_items",
    )


def stream_user_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of counted events, 30 minutes of inactivity apart.

    The stream keeps a durable log of counted, distinct events; sessions are
    cut from that log per user.
    """
    home = _home(spark, folder, "user_sessions")
    log = f"{home}/counted_events"
    stream = _counted(event_stream(spark, folder))
    run_until_caught_up(stream, home, _dedup_into_log(log, EVENT_SCHEMA))
    return sessions(read_log(spark, log, EVENT_SCHEMA))
