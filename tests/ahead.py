"""Run the cases of a parametrized test concurrently in a background thread pool.

On small data, query time is dominated by Spark's stage scheduling overhead, so queries parallelize well.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def submit_checks(
    request: pytest.FixtureRequest, check: Callable[[str, str], None]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check(name, data_dir)`` for the module's selected cases; ``tables`` names a data directory fixture."""
    selected_items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            (name, fixture_name): pool.submit(
                check, name, request.getfixturevalue(fixture_name)
            )
            for name, fixture_name in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)
