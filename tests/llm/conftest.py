import os

import pytest

from eventlens.llm.frames import SHARD_ITEMS_SETTING
from eventlens.llm.queries import TOKENIZER_DIR_ENV_VAR, VOCABULARY_FILE
from eventlens.operators.bloom import BLOOM_BLOCKS_SETTING
from eventlens.operators.hot_keys import HOT_KEY_ROWS_SETTING


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """A session with shards small enough that a few dozen duplicates trigger hot-key splitting."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set(SHARD_ITEMS_SETTING, "150")
    session.conf.set(HOT_KEY_ROWS_SETTING, "20")
    session.conf.set(BLOOM_BLOCKS_SETTING, "8")
    return session


@pytest.fixture(scope="session")
def vocabulary_path():
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], VOCABULARY_FILE)
