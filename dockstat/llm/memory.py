"""Memory of Python workers, which Spark keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, a function of a task's batches, after which Arrow gives back
    the memory that it no longer uses.  Idle workers would hold it otherwise,
    next to those at work."""
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return run
