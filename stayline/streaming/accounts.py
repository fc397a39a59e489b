"""Per-account tables updated incrementally from an event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stayline.features.cells import Cells
from stayline.features.families import PROFILE
from stayline.features.layout import Layout
from stayline.features.spec import Last
from stayline.features.wide import BEHAVIOUR_COUNT_COLUMN
from stayline.functions.scalars import RECENCY_SORT_KEY, RECENCY_FIELDS
from stayline.functions.sql import identifier
from stayline.operators.cleaning import filter_activity_events
from stayline.operators.latest import drop_superseded
from stayline.schema import KEY, SHUFFLE_KEY
from stayline.sources.scratch import cached
from stayline.sources.store import Table
from stayline.streaming.job import KeyedTable, StreamJob, append_once, compact

N_BUCKETS = 1 << 16
_BUCKET = f"int(pmod(xxhash64(account_id), {N_BUCKETS}))"


def _sort_by_bucket(rows: DataFrame) -> DataFrame:
    """Sort by account hash bucket to enable data skipping with Parquet page statistics."""
    bucketed_df = rows.withColumn("bucket", expr(_BUCKET))
    return bucketed_df.hint("rebalance", "period").sortWithinPartitions(
        "period", "bucket"
    )


def _read_matching_buckets(table: Table, keys_df: DataFrame) -> DataFrame:
    """Read a bucket-sorted table, pruned to the periods and buckets in ``keys_df``."""
    periods, buckets = keys_df.selectExpr(
        "collect_set(period)", f"collect_set({_BUCKET})"
    ).first()
    buckets_sql = ", ".join(map(str, buckets)) or "NULL"
    return table.read(periods).where(f"bucket IN ({buckets_sql})").drop("bucket")


class ActiveAccounts(StreamJob):
    """Appends each (period, account) key the first time it is seen.

    The table itself is the deduplication state. Unlike a streaming ``dropDuplicates``, this
    deduplicates a hot account's events before the shuffle, and each batch reads only the buckets
    of its own accounts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(spark, f"{folder}/active")

    def changes(self, stream: DataFrame) -> DataFrame:
        return filter_activity_events(stream).select(*KEY)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as keys_df:
            new_keys_df = self._unseen(keys_df) if self.table.version else keys_df
            self.table.append(_sort_by_bucket(new_keys_df), rebalance=False)
        compact(self.table, _sort_by_bucket, rebalance=False)

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")

    def accounts_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the stored accounts in the same periods and buckets as ``keys_df``."""
        return _read_matching_buckets(self.table, keys_df)

    def _unseen(self, keys_df: DataFrame) -> DataFrame:
        return keys_df.join(self.accounts_near(keys_df), list(KEY), "left_anti")


class Profiles(StreamJob):
    """Maintains each account's profile from the latest event in its latest period."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/profiles", ["account_id"])

    def changes(self, stream: DataFrame) -> DataFrame:
        fields = ", ".join(field.name for field in PROFILE)
        latest = f"max_by(struct(period, seq, {fields}), struct(period, {RECENCY_SORT_KEY})) AS latest"
        behaviour_df = filter_activity_events(stream).where("is_behaviour")
        profiles_df = behaviour_df.selectExpr(
            *(*KEY, *RECENCY_FIELDS.values()),
            *(f"{field.value} AS {field.name}" for field in PROFILE),
        )
        recent_df = drop_superseded(
            profiles_df, ["account_id"], ["period", *RECENCY_FIELDS]
        )
        return (
            recent_df.groupBy("account_id")
            .agg(expr(latest))
            .select("account_id", "latest.*")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)

    def read(self) -> DataFrame:
        return self.table.read()


class Features(StreamJob):
    """Maintains a wide feature table that matches the batch job's output for the same events.

    Streaming aggregations do not support exact distinct counts. Instead, each batch's partial
    aggregates (cells) are stored, and the affected accounts are recomputed from all their partials.
    Only those accounts' buckets are read, so a small batch does not rescan its whole period.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        if any(isinstance(feature, Last) for feature in layout.features):
            raise ValueError("values of the latest event are kept by the Profiles job")
        super().__init__(spark, folder)
        self.layout = layout
        self.cells = Cells([*layout.columns, BEHAVIOUR_COUNT_COLUMN])
        self.partials = Table(spark, f"{folder}/partials")
        self.table = KeyedTable(spark, f"{folder}/features", SHUFFLE_KEY)
        saved_layout = self.partials.notes.get("layout")
        if saved_layout and Layout.from_dict(saved_layout) != layout:
            raise ValueError(f"{folder} holds the cells of another layout")

    def changes(self, stream: DataFrame) -> DataFrame:
        return self.cells.parts(filter_activity_events(stream))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(Cells.combine(batch)) as new_partials_df:
            sorted_df = _sort_by_bucket(new_partials_df)
            layout = self.layout.to_dict()
            append_once(
                self.partials, sorted_df, batch_id, rebalance=False, layout=layout
            )
            self.table.upsert(
                self.recompute(self.cells_near(new_partials_df), new_partials_df)
            )
        compact(
            self.partials,
            lambda rows: _sort_by_bucket(Cells.combine(rows)),
            rebalance=False,
        )

    def cells_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the stored partial aggregates in the same periods and buckets as ``keys_df``."""
        return _read_matching_buckets(self.partials, keys_df)

    def recompute(self, partials_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Recompute the features for the (period, account) keys in ``keys_df``.

        The semi join runs after aggregation, when even a hot account is a single row. Spark pushes
        the join down automatically if the keys are small enough to broadcast.
        """
        feature_exprs = (
            f"{self.cells.sql(c)} AS {identifier(c.name)}" for c in self.layout.columns
        )
        return (
            self.cells.gather(Cells.combine(partials_df))
            .join(
                keys_df.select(*SHUFFLE_KEY).distinct(), list(SHUFFLE_KEY), "left_semi"
            )
            .where(f"{self.cells.sql(BEHAVIOUR_COUNT_COLUMN)} IS NOT NULL")
            .selectExpr(*KEY, *feature_exprs)
        )

    def read(self) -> DataFrame:
        return self.table.read()
