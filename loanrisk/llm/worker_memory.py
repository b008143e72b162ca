"""What Python workers hold in memory between tasks.

Spark keeps its Python workers from stage to stage, and with them whatever an
operator remembered there.  A worker therefore holds the word cache of one
operator at a time, that of the last one to ask, and hands freed memory back to
the system when a task ends.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

_in_use: list[dict] = []


def keep_only(cache: dict, most: int) -> None:
    """Empty every cache that was used before ``cache``, and this one too beyond ``most`` entries."""
    if not any(c is cache for c in _in_use):
        for other in _in_use:
            other.clear()
        _in_use[:] = [cache]
    if len(cache) > most:
        cache.clear()


def releasing[T](run: Callable[[Iterator[T]], Iterator[T]]) -> Callable[[Iterator[T]], Iterator[T]]:
    """``run``, for ``mapInArrow``, with unused memory released at the end of each task."""

    def wrapped(batches: Iterator[T]) -> Iterator[T]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            # The C library of other systems than Linux has no such function, and keeps less.
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return wrapped
