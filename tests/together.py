"""Run parametrized test cases concurrently. On tiny tables, single-threaded query planning dominates runtime."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case`` for each selected test using the calling fixture; yield futures keyed by test parameters."""
    param_names = list(inspect.signature(run_case).parameters)
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        tuple(item.callspec.params[name] for name in param_names) for item in test_items
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
