"""Bounded retry around a batch write."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from typing import TypeVar

T = TypeVar("T")
log = logging.getLogger(__name__)


def with_retries(
    action: Callable[[], T],
    attempts: int = 3,
    delay_s: float = 5.0,
    what: str = "write",
    sleep: Callable[[float], None] = time.sleep,
) -> T:
    """Run ``action`` up to ``attempts`` times, ``delay_s`` seconds apart, on
    any exception; re-raise the last error.  The action must be idempotent,
    which the batch-table writes are (each overwrites its own partition)."""
    if attempts < 1:
        raise ValueError("attempts must be at least 1")
    for attempt in range(1, attempts + 1):
        try:
            return action()
        except Exception as exc:
            if attempt == attempts:
                log.error("%s failed after %d attempts: %s", what, attempts, exc)
                raise
            log.warning("%s attempt %d failed (%s); retrying in %ss", what, attempt, exc, delay_s)
            sleep(delay_s)
    raise AssertionError("unreachable")
