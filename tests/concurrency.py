"""Run independent queries concurrently. On small tables they are mostly idle, so this saves minutes."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_selected_cases(
    request: pytest.FixtureRequest, test_func: Callable, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case`` for each selected case of a parametrized test and yield futures keyed by parameter values."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if getattr(item, "function", None) is test_func
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        tuple(value for _, value in sorted(case.items())): pool.submit(run_case, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
