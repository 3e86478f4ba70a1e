"""Abandoned cart reminders."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.analytics.products import USER_PRODUCT_KEY, purchase_times
from eventlens.functions.rules import ADD_TO_CART, PURCHASE, is_type, all_not_null
from eventlens.functions.time import HOUR, time_literal
from eventlens.operators.hot_keys import HotKeys
from eventlens.operators.joins import lookup
from eventlens.operators.ordered import as_of_join
from eventlens.schemas import TEXT, TIME, build_schema
from eventlens.sinks.progress import ProgressCheckpoint
from eventlens.sinks.tables import BatchTable, KeyedTable
from eventlens.streaming.job import TableJob
from eventlens.streaming.lateness import filter_on_time

ACTIVITY_SCHEMA = build_schema(
    user_id=TEXT, product_id=TEXT, event_type=TEXT, event_timestamp=TIME
)
CART_SCHEMA = build_schema(user_id=TEXT, product_id=TEXT, carted_at=TIME)
REMINDER_SCHEMA = build_schema(CART_SCHEMA, due_at=TIME)


class CartReminders(TableJob):
    """Emits a reminder when a user adds a product to the cart and does not buy it within `wait`.

    The clock is the maximum event time of on-time events. Each reminder is written once, as soon as
    it is due, and retracted if a delayed event shows that the purchase was made in time. Pending
    carts are persisted in the `activity` table, so they survive a restart.
    """

    def __init__(self, spark: SparkSession, folder: str, wait: timedelta = HOUR):
        super().__init__(spark, folder)
        self.wait = wait
        self.table = KeyedTable(
            spark,
            f"{self.folder}/reminders",
            REMINDER_SCHEMA,
            CART_SCHEMA.names,
            dated_by="carted_at",
        )
        self.activity = BatchTable(
            spark,
            f"{self.folder}/activity",
            ACTIVITY_SCHEMA,
            dated_by="event_timestamp",
        )
        self._progress = ProgressCheckpoint(spark, f"{self.folder}/_progress")

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_on_time(stream).select(*ACTIVITY_SCHEMA.names)

    def write(self, batch: DataFrame, label: str) -> None:
        min_time, max_time = batch.agg(
            F.min("event_timestamp"), F.max("event_timestamp")
        ).first()
        if min_time is None:
            return
        prev_clock = datetime.fromisoformat(
            self._progress.get("clock", max_time.isoformat())
        )
        clock = max(prev_clock, max_time)

        new_activity = batch.filter(
            all_not_null(*USER_PRODUCT_KEY) & is_type(ADD_TO_CART, PURCHASE)
        )
        self.activity.append(new_activity, label)

        # Only carts since the cutoff can be new, become due, or be resolved by a new purchase.
        cutoff = min(min_time, prev_clock) - self.wait
        recent_activity = self.activity.read_since(cutoff)
        pending = recent_activity.filter(
            F.col("event_timestamp") > time_literal(prev_clock - self.wait)
        )
        affected_keys = (
            new_activity.unionByName(pending).select(*USER_PRODUCT_KEY).distinct()
        )
        hot_keys = HotKeys(recent_activity, USER_PRODUCT_KEY)

        def filter_affected(df: DataFrame) -> DataFrame:
            return lookup(df, affected_keys, USER_PRODUCT_KEY, "left_semi", hot_keys)

        abandoned_carts = self._unbought_carts(
            filter_affected(recent_activity), hot_keys
        )
        due_reminders = abandoned_carts.filter(F.col("due_at") <= time_literal(clock))
        stored_reminders = filter_affected(self.table.read_since(cutoff))
        self.table.upsert(
            due_reminders.join(stored_reminders, CART_SCHEMA.names, "left_anti"),
            label,
            remove=stored_reminders.join(due_reminders, CART_SCHEMA.names, "left_anti"),
        )
        self._progress.save(clock=clock.isoformat())

    def _unbought_carts(self, activity: DataFrame, hot_keys: HotKeys) -> DataFrame:
        cart_events = activity.filter(is_type(ADD_TO_CART))
        carts = cart_events.selectExpr(
            *USER_PRODUCT_KEY, "event_timestamp AS carted_at"
        ).distinct()
        purchases = purchase_times(activity)
        return (
            as_of_join(
                carts, purchases, hot_keys, "carted_at", "purchased_at", forward=True
            )
            .withColumn("due_at", F.col("carted_at") + F.lit(self.wait))
            .filter("purchased_at IS NULL OR purchased_at > due_at")
            .select(*REMINDER_SCHEMA.names)
        )
