"""Reporting of non-fatal job failures.

A job attempts every item and returns its result even if some fail. Failures are reported here so that
the caller can exit with a non-zero status afterwards.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

logger = logging.getLogger(__name__)

_failure_listeners: dict[int, list[str]] = {}


def report_failure(message: str) -> None:
    logger.warning(message)
    for failures in list(_failure_listeners.values()):
        failures.append(message)


@contextmanager
def watching_failures() -> Iterator[list[str]]:
    """Yield a list that collects failures reported by any thread while the context is active."""
    failures: list[str] = []
    _failure_listeners[id(failures)] = failures
    try:
        yield failures
    finally:
        del _failure_listeners[id(failures)]
