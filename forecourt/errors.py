"""Job exceptions, and context managers that control how named queries handle aborted jobs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

log = logging.getLogger(__name__)

_raise_on_abort = ContextVar("stops_are_raised", default=False)


class JobAbortedError(ValueError):
    """The job's input failed validation. The failing step persisted nothing."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same store first. This job's changes were not applied."""


@contextmanager
def logging_stops() -> Iterator[None]:
    """Log and suppress ``JobAbortedError`` so that a query can still return the stored data."""
    try:
        yield
    except JobAbortedError as error:
        if _raise_on_abort.get():
            raise
        log.error("Run stopped: %s", error)


@contextmanager
def raising_stops() -> Iterator[None]:
    """Make queries in the block propagate ``JobAbortedError`` to avoid publishing empty results."""
    token = _raise_on_abort.set(True)
    try:
        yield
    finally:
        _raise_on_abort.reset(token)
