"""Sink for time-series stores that accept line protocol over HTTP."""

import gzip
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from itertools import batched
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.functions.points import has_fields, protocol_line
from eventlens.functions.rules import sum_or_zero

_TIMEOUT_SECONDS = 60


@dataclass(frozen=True)
class WriteEndpoint:
    """A line protocol write endpoint. `headers` may contain a token, so the repr omits them.

    Each task posts its own lines. The store overwrites points with the same tags and timestamp,
    so retrying a request, task or batch is idempotent.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    lines_per_request: int = 5_000
    retry_seconds: tuple[float, ...] = (1, 5, 25)
    open_url: Callable = field(default=urlopen, repr=False)

    def write(self, points: DataFrame) -> int:
        """Write points, which must be unique by tags and timestamp, and return the number sent."""
        lines = points.filter(has_fields()).select(protocol_line())
        return (
            lines.mapInArrow(self._send, "sent long")
            .agg(sum_or_zero("sent"))
            .first()[0]
        )

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch.column(0).to_pylist())
        for chunk in batched(lines, self.lines_per_request):
            self._post_patiently(
                gzip.compress("\n".join(chunk).encode(), compresslevel=1)
            )
            yield pa.record_batch({"sent": [len(chunk)]})

    def _post_patiently(self, body: bytes) -> None:
        """Post `body`, retrying with backoff only on network errors and 429 or 5xx responses."""
        for delay in self.retry_seconds:
            try:
                return self._post(body)
            except OSError as error:
                if _is_client_error(error):
                    raise
                time.sleep(delay)
        return self._post(body)

    def _post(self, body: bytes) -> None:
        headers = {
            "Content-Type": "text/plain; charset=utf-8",
            "Content-Encoding": "gzip",
        }
        request = Request(self.url, body, {**headers, **self.headers})
        self.open_url(request, timeout=_TIMEOUT_SECONDS).close()


def _is_client_error(error: OSError) -> bool:
    if not isinstance(error, HTTPError) or error.code == HTTPStatus.TOO_MANY_REQUESTS:
        return False
    return error.code < HTTPStatus.INTERNAL_SERVER_ERROR
