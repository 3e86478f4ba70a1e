"""Run slow parametrized test cases in a thread pool, as small Spark jobs leave most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 6


def start_cases(
    request: pytest.FixtureRequest, run_case: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Yield a `run_case(*case)` future per selected case. Use with `yield from` in a fixture."""
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(_MAX_WORKERS)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
