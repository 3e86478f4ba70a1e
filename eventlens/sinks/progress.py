"""Job progress checkpoints, stored alongside the job's output."""

import json
import re

from pyspark.sql import SparkSession

from eventlens import files

_CHECKPOINT_FILE_PATTERN = re.compile(r"(\d+)\.json")


class ProgressCheckpoint:
    """Small key-value state that survives restarts. Each save writes a new versioned JSON file."""

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self._spark = spark
        self._folder = checkpoint_dir

    def get(self, key: str, default=None):
        return self._load(self._newest()).get(key, default)

    def save(self, **updates) -> None:
        latest_version = self._newest()
        payload = json.dumps({**self._load(latest_version), **updates})
        files.create_text_atomically(
            self._spark, self._path(latest_version + 1), payload
        )

    def _newest(self) -> int:
        matches = map(
            _CHECKPOINT_FILE_PATTERN.fullmatch, files.names(self._spark, self._folder)
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def _load(self, version: int) -> dict:
        return (
            json.loads(files.read_text(self._spark, self._path(version)))
            if version
            else {}
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
