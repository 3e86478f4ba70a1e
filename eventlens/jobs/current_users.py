"""A table of current users, maintained by incremental loads."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics.dimensions import VERSION_ORDER, current
from eventlens.schemas import LONG, TEXT, TIME, build_schema
from eventlens.sinks.tables import KeyedTable

CURRENT_USER = build_schema(
    user_id=TEXT,
    user_name=TEXT,
    email=TEXT,
    region_id=LONG,
    updated_at=TIME,
    version_id=LONG,
)


class CurrentUsers(KeyedTable):
    """The latest version per user id according to `VERSION_ORDER`. Null ids count as one key.

    A late-arriving older version never overwrites a newer one. Each load is written and recorded
    atomically, so all loads can be reapplied after an interruption; `last_label` identifies the
    last one applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, CURRENT_USER, keys=["user_id"], order=VERSION_ORDER
        )

    def apply(self, versions: DataFrame, load_name: str) -> None:
        """Upsert a batch of user versions, unless `load_name` has already been applied."""
        self.upsert(current(versions, "user_id"), load_name)
