"""Tests for running actions concurrently."""

from __future__ import annotations

import pytest

from switchyard.session import MAX_CONCURRENT_ACTIONS, side_by_side


def test_dependency_chain_longer_than_thread_pool_does_not_deadlock(spark):
    with side_by_side(spark) as submit:
        future = submit(lambda: 0)
        for _ in range(3 * MAX_CONCURRENT_ACTIONS):
            future = submit(lambda upstream: upstream.result(timeout=60) + 1, future)
    assert future.result() == 3 * MAX_CONCURRENT_ACTIONS


def test_failure_propagates_to_dependent_actions(spark):
    with side_by_side(spark) as submit:
        future = submit(
            lambda upstream: upstream.result(timeout=60), submit(lambda: 1 / 0)
        )
    with pytest.raises(ZeroDivisionError):
        future.result()
