"""Join events with their dimensions to build the denormalized flat table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.analytics.dimensions import (
    VERSION_ORDER,
    current,
    effective_prices,
    product_catalogue,
    join_latest_version,
)
from eventlens.functions import rules
from eventlens.operators.blocks import Blocks
from eventlens.operators.bloom import sparse_join
from eventlens.operators.hot_keys import HotKeys, GroupStats, collect_group_stats
from eventlens.operators.joins import lookup, require_unique
from eventlens.operators.ordered import as_of_join
from eventlens.operators.sizing import estimated_bytes, has_known_size, is_broadcastable
from eventlens.schemas import (
    ENRICHED_EVENT_SCHEMA,
    FLAT_EVENT_SCHEMA,
    TABLE_SCHEMAS,
    require_columns,
)
from eventlens.sinks.partitions import rebalance_by
from eventlens.sources.tables import Shop
from eventlens.sources.warehouse import TableName, Warehouse
from eventlens.workspace import materialize

_DIMENSION_KEYS = {
    "dim_user": "user_id",
    "dim_session": "session_id",
    "dim_product": "product_id",
}
_DIMENSION_TABLES = (*_DIMENSION_KEYS, "dim_category")
_EVENT_ORDER = ("user_id", "session_id", "product_id", "event_timestamp")

BUCKET_BYTES = 64 * 2**20
_MAX_BUCKETS = 2**16


@dataclass(frozen=True)
class Dimension:
    """A dimension's stored `rows`, with a `reduce` function returning the current row per `key`.

    If `buckets` is set, the rows are partitioned by a `bucket` column derived from the key's hash.
    """

    key: str
    rows: DataFrame
    reduce: Callable[[DataFrame], DataFrame]
    buckets: int = 0

    def current(self) -> DataFrame:
        return self.reduce(self.rows)

    def stored(
        self, bucket_bytes: int = BUCKET_BYTES, size_bytes: int = 0
    ) -> "Dimension":
        """Materialize the current rows, bucketed so that a key lookup reads about `bucket_bytes`.

        If the `size_bytes` estimate covers at least two buckets, rows are bucketed directly.
        Otherwise they are first written unbucketed to measure their size.
        """
        df = self.current()
        if size_bytes < 2 * bucket_bytes:
            df = materialize(df, "dimension")
            size_bytes = estimated_bytes(df)
        num_buckets = min(size_bytes // bucket_bytes, _MAX_BUCKETS)
        if num_buckets < 2:
            return Dimension(self.key, df, lambda df: df)
        bucketed = df.withColumn("bucket", self._bucket(num_buckets))
        df = materialize(
            rebalance_by(bucketed, "bucket"), "dimension", partition_by=["bucket"]
        )
        return Dimension(self.key, df, lambda df: df.drop("bucket"), num_buckets)

    def with_rows(self, new_rows: DataFrame) -> "Dimension":
        if self.buckets:
            new_rows = new_rows.withColumn("bucket", self._bucket(self.buckets))
        return replace(self, rows=self.rows.unionByName(new_rows))

    def used_by(self, events: DataFrame) -> "Dimension":
        """Prune rows to the keys in `events`, at any cardinality, without shuffling unmatched rows.

        A dimension no larger than the events is not pruned, as finding the keys would cost more.
        """
        is_small_dimension = estimated_bytes(self.rows) <= estimated_bytes(events)
        if is_small_dimension and (
            is_broadcastable(self.rows) or has_known_size(events)
        ):
            return self
        df = self.rows
        event_keys = events.select(self.key).distinct()
        if self.buckets:
            used_buckets = (
                events.select(self._bucket(self.buckets)).distinct().collect()
            )
            df = df.filter(F.col("bucket").isin([row[0] for row in used_buckets]))
        join_fn = lookup if is_broadcastable(event_keys) else sparse_join
        return replace(self, rows=join_fn(df, event_keys, [self.key], "left_semi"))

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.hash(self.key), num_buckets)


@dataclass(frozen=True)
class Dimensions:
    """Lookup data for event enrichment: users, sessions, products and payment method names."""

    users: Dimension
    sessions: Dimension
    products: Dimension
    payment_methods: Mapping[str, str] = field(
        default_factory=rules.PAYMENT_METHODS.copy
    )

    @classmethod
    def from_versions(
        cls,
        users: DataFrame,
        sessions: DataFrame,
        products: DataFrame,
        categories: DataFrame,
    ) -> "Dimensions":
        """Build dimensions using the latest version of each key. Raises on duplicate category ids."""
        require_unique(categories, "category_id")

        def get_current_users(versions: DataFrame) -> DataFrame:
            return current(
                versions, "user_id", "user_name", "email", "region_id", for_join=True
            )

        def get_current_sessions(versions: DataFrame) -> DataFrame:
            return current(
                versions, "session_id", "start_time", "device_type", for_join=True
            )

        def get_current_products(versions: DataFrame) -> DataFrame:
            return product_catalogue(versions, categories).drop(
                "category_id", "parent_category_id"
            )

        return cls(
            Dimension("user_id", users, get_current_users),
            Dimension("session_id", sessions, get_current_sessions),
            Dimension("product_id", products, get_current_products),
        )

    @classmethod
    def of(cls, shop: Shop) -> "Dimensions":
        return cls.from_versions(*map(shop.read, _DIMENSION_TABLES))

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, database: str, schema: str
    ) -> "Dimensions":
        """Extract the dimension tables from a warehouse and conform them to their declared schemas.

        Raises if a declared column other than the tie-breaking `version_id` is missing.
        """

        def extract_table(table: str) -> DataFrame:
            qualified_name = TableName(database, schema, table)
            expected_schema = TABLE_SCHEMAS[table]
            df = warehouse.read_table(*qualified_name)
            require_columns(
                [*df.columns, "version_id"],
                expected_schema.names,
                ".".join(qualified_name),
            )
            if table in _DIMENSION_KEYS:
                order_cols = [
                    column for column in VERSION_ORDER if column in df.columns
                ]
                df = warehouse.read_newest(
                    qualified_name, _DIMENSION_KEYS[table], order_cols
                )
            return df.to(expected_schema)

        return cls.from_versions(*map(extract_table, _DIMENSION_TABLES))

    def stored(self) -> "Dimensions":
        """Materialize each dimension for reuse across jobs."""
        return self.each(Dimension.stored)

    def used_by(self, events: DataFrame) -> "Dimensions":
        """Prune dimensions to the keys in stored `events` before their versions are sorted."""
        return self.each(lambda dimension: dimension.used_by(events))

    def each(self, transform: Callable[[Dimension], Dimension]) -> "Dimensions":
        transformed = map(transform, (self.users, self.sessions, self.products))
        return Dimensions(*transformed, self.payment_methods)


def enrich_events(events: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add user, session and product attributes and derived columns to each event.

    Null or unmatched keys yield nulls; no event is dropped or duplicated. `events` may be a stream.
    """
    return _join_dimensions(events, dimensions).select(*ENRICHED_EVENT_SCHEMA.names)


def flatten_events(
    events: DataFrame,
    dimensions: Dimensions,
    partition_col: str | None = None,
    keep: Sequence[str] = (),
    tallies: Mapping[object, GroupStats] | None = None,
) -> DataFrame:
    """Enrich events and add session totals computed over the input events.

    The totals repeat on every row of a session, so sum them from `session_totals` instead.
    `partition_col`, such as a date, splits the session totals and partitions the rows for writing.
    It and the columns in `keep` are passed through. To save a scan, pass `tallies` from
    `collect_event_stats`, with one entry per partition value.
    """
    partition_cols = [partition_col] if partition_col else []
    joined = _join_dimensions(
        events, dimensions, rules.session_total_columns(), partition_col, tallies
    )
    return joined.select(*partition_cols, *FLAT_EVENT_SCHEMA.names, *keep)


def collect_event_stats(
    events: DataFrame, partition_col: Column, *aggregates: Column
) -> list[tuple]:
    """Collect each partition value with its `GroupStats` for `flatten_events` and any `aggregates`."""
    return collect_group_stats(events, _EVENT_ORDER[:1], partition_col, *aggregates)


def _join_dimensions(
    events: DataFrame,
    dimensions: Dimensions,
    session_aggs: Sequence[Column] = (),
    partition_col: str | None = None,
    tallies: Mapping[object, GroupStats] | None = None,
) -> DataFrame:
    """Join the dimensions, shuffling stored events at most once, before the joins widen them."""
    session_keys = ["session_id", partition_col] if partition_col else ["session_id"]
    sessions = dimensions.sessions.current()
    tables = [
        (dim.current(), [dim.key]) for dim in (dimensions.users, dimensions.products)
    ]
    session_lookup = sessions
    if session_aggs:
        # Combine the totals with the session attributes to save one join against all events.
        session_lookup = (
            events.groupBy(*session_keys)
            .agg(*session_aggs)
            .join(sessions, "session_id", "left")
        )
    small_tables, large_tables = [], []
    for table, keys in [(session_lookup, session_keys), *tables]:
        (small_tables if is_broadcastable(table) else large_tables).append(
            (table, keys)
        )

    if events.isStreaming or len(large_tables) + bool(partition_col) <= 1:
        joined = rebalance_by(events, partition_col) if partition_col else events
        remaining = large_tables + small_tables
    else:
        blocks = Blocks(events, _EVENT_ORDER, partition_col, tallies)

        def build_block_lookup(table: DataFrame, keys: list[str]) -> DataFrame:
            if session_aggs and keys == session_keys:
                return blocks.wanted(keys, *session_aggs).join(
                    sessions, "session_id", "left"
                )
            return blocks.addressed(table, keys)

        joined = blocks.joined(
            [(build_block_lookup(table, keys), keys) for table, keys in large_tables]
        )
        remaining = small_tables
    for table, keys in remaining:
        joined = lookup(joined, table, keys)
    return joined.withColumns(
        {
            "discounted_price": rules.apply_campaign_discount(F.col("price")),
            "engagement_score": rules.engagement_score(),
            "payment_method": rules.payment_method(dimensions.payment_methods),
        }
    )


def session_totals(events: DataFrame) -> DataFrame:
    """Aggregate event count, value and cart items per session; null session ids form one group."""
    return events.groupBy("session_id").agg(
        F.count("*").alias("events"), *rules.session_total_columns()
    )


def user_regions(user_versions: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each user's current region id and that region's location attributes."""
    users = current(user_versions, "user_id", "region_id")
    return lookup(
        users, regions, ["region_id"], hot=HotKeys(user_versions, ["region_id"])
    )


def events_with_region(
    events: DataFrame, user_versions: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return each event with its user's country, state, city and postal code."""
    event_cols = [
        "user_id",
        "session_id",
        "product_id",
        "event_type",
        "event_timestamp",
    ]
    joined = lookup(
        events.select(*event_cols), user_regions(user_versions, regions), ["user_id"]
    )
    return joined.select(*event_cols, *regions.columns)


def purchases_as_of(events: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Return each purchase with its point-in-time price, current price and expected total."""
    purchase_cols = [
        "session_id",
        "product_id",
        "event_timestamp",
        "quantity",
        "total_price",
    ]
    join_keys = ["product_id", "event_timestamp"]
    purchases = events.filter(rules.is_type(rules.PURCHASE)).select(
        *purchase_cols, "campaign_code"
    )
    hot_products, hot_product_times = HotKeys.for_each(
        purchases, [["product_id"], join_keys]
    )
    prices = effective_prices(product_versions).withColumnRenamed("price", "price_then")

    def with_prices(df: DataFrame) -> DataFrame:
        joined = as_of_join(df, prices, hot_products, "event_timestamp", "updated_at")
        return join_latest_version(
            joined, product_versions, "product_id", "price", hot=hot_products
        )

    if hot_product_times.pieces is None:
        priced = with_prices(purchases)
    else:
        # Time slicing cannot fix skew at a single timestamp, so price the distinct keys and join back.
        price_lookup = with_prices(purchases.select(*join_keys).distinct())
        priced = lookup(purchases, price_lookup, join_keys, hot=hot_product_times)
    return priced.select(
        *purchase_cols,
        "price_then",
        F.col("price").alias("current_price"),
        rules.apply_campaign_discount(F.col("quantity") * F.col("price_then")).alias(
            "expected_total"
        ),
    )
