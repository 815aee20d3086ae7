"""The real-time recommender: a Structured Streaming job over the rating feed.

The feed is read with ``readStream`` and a fixed schema. The stream's own state
tells which messages are new (:func:`reelspark.streaming.feed.new_messages`), so no batch reads the events of earlier ones.
Each micro-batch is handled in ``foreachBatch`` and applied to a
:class:`TableStore` as **one** atomic commit tagged with the stream and the batch:

* ``events``, ``quarantine`` and ``late_events`` grow by a part: valid events,
  invalid messages, and events that arrive more than a day late;
* ``history``, by user: the latest rating of each movie, from the files or the feed;
* ``recent``, by user: the twenty movies rated last in the feed;
* ``recs``, by user: the recommendation lists; touched users get a list
  recomputed from their recent movies and the stored item neighbours;
* ``popular``, by movie, and ``hour_members``, by hour: counts that a batch adds to.

The last five are keyed tables. A batch reads and rewrites only the buckets of
its users, movies and hours, so its cost follows what it changes.

A repeated batch is recognised by its id and skipped. A stream that starts anew over
tables of an earlier one, because its checkpoint was lost, also leaves out
what the earlier one has stored. Every table's final content depends only on
the set of messages, not on how they were cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators.ranking import REC_SCHEMA, top_k
from reelspark.operators.recommend import neighbor_recs
from reelspark.sources.store import Part, TableStore, is_file
from reelspark.streaming import feed

N_RECENT = 20
K = 10

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

RECENT_SCHEMA = "uid INT, rank INT, mid INT, score DOUBLE, ts TIMESTAMP, event_id BIGINT"
EVENT_SCHEMA = "event_id BIGINT, uid INT, mid INT, score DOUBLE, ts TIMESTAMP, seq BIGINT, arrived TIMESTAMP"
BAD_SCHEMA = "seq BIGINT, arrived TIMESTAMP, payload STRING, reason STRING"
LATE_SCHEMA = (
    "event_id BIGINT, seq BIGINT, uid INT, mid INT, score DOUBLE, ts TIMESTAMP, "
    "arrived TIMESTAMP, lag_seconds BIGINT"
)

# Tables that every batch adds a part to; their parts can be merged while the job is not running.
GROWING = ["events", "quarantine", "late_events"]


class RealtimeRecommender:
    """Applies feed micro-batches to the store; see the module docstring."""

    def __init__(
        self,
        store: TableStore,
        ratings_with_line: DataFrame,
        catalog_mids: DataFrame,
        neighbors: DataFrame,
        stored_recs: DataFrame,
        n_recent: int = N_RECENT,
        k: int = K,
    ):
        self.store = store
        self.spark: SparkSession = store.spark
        self.n_recent = n_recent
        self.k = k
        if not store.exists("events"):
            empty = self.spark.createDataFrame
            events = empty([], EVENT_SCHEMA)
            plain = {
                "catalog": catalog_mids.select("mid").distinct(),
                "neighbors": neighbors.select("mid", "neighbor", "sim"),
                "events": events,
                "quarantine": empty([], BAD_SCHEMA),
                "late_events": empty([], LATE_SCHEMA),
            }
            filed, _ = store.stage("history", feed.upsert_history(feed.history_candidates_from_file(ratings_with_line)))
            keyed = {
                "history": (filed, "uid"),
                "recent": (empty([], RECENT_SCHEMA), "uid"),
                "recs": (stored_recs.select(F.col("uid").cast("long"), F.col("recs").cast(REC_SCHEMA), "written_at"), "uid"),
                "popular": (feed.popular_sums(events, events), "mid"),
                "hour_members": (feed.hour_members(events), "hour"),
            }
            store.commit([
                *[store.stage(table, df)[1] for table, df in plain.items()],
                *[part for table, (df, key) in keyed.items() for part in store.stage_keyed(table, df, key)[1]],
            ])

    def process(self, messages: DataFrame, batch_id: int, stream: str | None = None) -> None:
        """Apply a batch of checked messages, each new to its stream, unless ``stream`` has committed it before."""
        store = self.store
        if stream is not None and store.has_batch(stream, batch_id):
            return
        store = store.snapshot()
        messages = messages.persist()
        try:
            fresh, bad = feed.first_events(messages), feed.bad_messages(messages)
            if (earlier := store.parts_of_others("events", stream)) is not None:
                fresh = fresh.join(earlier.select("event_id"), "event_id", "left_anti")
            if (earlier := store.parts_of_others("quarantine", stream)) is not None:
                bad = bad.join(earlier.select("seq"), "seq", "left_anti")
            fresh, event_part = store.stage("events", fresh, "append")
            _, bad_part = store.stage("quarantine", bad.select("seq", "arrived", "payload", "reason"), "append")
        finally:
            messages.unpersist()
        staged = [event_part, bad_part]
        if event_part.rows:
            staged += self._apply(store, fresh)
        store.commit(staged, batch_id, stream)

    def _apply(self, store: TableStore, fresh: DataFrame) -> list[Part]:
        """Stage what new events change in all other tables."""
        known = store.read("history", store.touched("history", fresh, "uid")).where("streamed")
        new_pairs = fresh.select("uid", "mid").distinct().join(known.select("uid", "mid"), ["uid", "mid"], "left_anti")
        history, staged = store.stage_changes(
            "history", feed.history_candidates_from_feed(fresh), "uid",
            lambda old, new: feed.upsert_history(old.unionByName(new)))
        recent, parts = store.stage_changes("recent", fresh, "uid", self._latest)
        staged += parts

        touched = fresh.select("uid").distinct()
        lists = neighbor_recs(
            store.read("neighbors"), recent.join(touched, "uid", "left_semi").select("uid", "mid", "score"),
            history.join(touched, "uid", "left_semi").select("uid", "mid"), store.read("catalog"), self.k,
        )
        lists, _ = store.stage("lists", touched.join(lists, "uid", "left").select(
            F.col("uid").cast("long").alias("uid"),
            F.coalesce("recs", F.array().cast(REC_SCHEMA)).alias("recs"),
            F.current_timestamp().alias("written_at"),
        ))
        add = lambda keys, sums: lambda old, new: old.unionByName(new).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
        for table, changes, key, combine in [
            ("recs", lists, "uid", lambda old, new: old.join(new, "uid", "left_anti").unionByName(new)),
            ("popular", feed.popular_sums(fresh, new_pairs), "mid", add(["mid"], ["n_events", "n_users", "total"])),
            ("hour_members", feed.hour_members(fresh), "hour", add(["hour", "kind", "id"], ["n"])),
        ]:
            staged += store.stage_changes(table, changes, key, combine)[1]
        return [*staged, store.stage("late_events", feed.late_events(fresh), "append")[1]]

    def _latest(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Each user's most recent movies, from the ones kept so far and new events."""
        columns = ["uid", "mid", "score", "ts", "event_id"]
        pairs = feed.latest_per_pair(old.select(columns).unionByName(new.select(columns)))
        ranked = top_k(pairs, ["uid"], [F.desc("ts"), F.desc("event_id")], self.n_recent)
        return ranked.select("uid", "rank", "mid", "score", "ts", "event_id")


def run_feed(
    job: RealtimeRecommender,
    feed_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every message now in ``feed_path`` and stop (``availableNow``).

    ``feed_path`` is a folder of Parquet files, new files being new messages,
    or a single Parquet file (streamed from its folder through a file-name
    filter).
    """
    spark = job.spark
    reader = spark.readStream.schema(feed.FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = feed_path.rstrip("/").rpartition("/")
    stream = reader.option("pathGlobFilter", name).parquet(folder) if is_file(spark, feed_path) else reader.parquet(feed_path)

    def handle(messages: DataFrame, batch_id: int) -> None:
        job.process(messages, batch_id, spark.sparkContext.getLocalProperty("sql.streaming.queryId"))

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # keeps the state of all messages on disk, not in memory
    try:
        query = (
            feed.new_messages(feed.check_messages(stream)).writeStream.outputMode("update").foreachBatch(handle)
            .option("checkpointLocation", f"{job.store.root}/_checkpoints/feed")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
