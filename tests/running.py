"""Test helpers for running jobs concurrently and injecting commit failures."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from storecast.sources import files

WORKERS = 4


@contextmanager
def started(
    request: pytest.FixtureRequest, run_job: Callable[..., object]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_job`` with the parameters of each selected test in the requesting module.

    Yields the futures keyed by parameter values. Jobs run concurrently because a small job leaves most cores idle.
    """
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    params_by_key = {
        tuple(test.callspec.params.values()): test.callspec.params for test in tests
    }
    pool = ThreadPoolExecutor(WORKERS)
    try:
        yield {
            key: pool.submit(run_job, **params) for key, params in params_by_key.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def stopped_before_writing(table_name: str) -> Iterator[None]:
    """Inject a failure just before a commit to ``table_name`` and assert that the block raises it."""
    original_create_text = files.create_text

    def fail_on_commit(spark, path, text):
        if f"/{table_name}/_commits/" in path:
            raise InterruptedError("stopped by the test")
        original_create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "create_text", fail_on_commit)
        yield
