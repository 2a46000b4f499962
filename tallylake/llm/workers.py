"""Limit a Python worker's memory usage to what its current step needs.

Spark reuses a worker for the tasks of many steps. Without cleanup, it would retain every step's caches and freed
memory, in addition to the executor's heap.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from functools import lru_cache
from typing import Any

import pyarrow as pa

_step: tuple[str, str] | None = None
_cache_clearers: list[Callable[[], None]] = []


def step_cache(build: Callable[..., Any]) -> Callable[..., Any]:
    """Cache a function's most recent result across tasks until the worker starts a different step."""
    cached = lru_cache(maxsize=1)(build)
    _cache_clearers.append(cached.cache_clear)
    return cached


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Arrow and glibc each retain it for reuse, and neither can use the other's."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def run_step(func: Callable[..., Any], *args: Any) -> Any:
    """Call a task function, first clearing caches and releasing memory if the worker last ran a different one."""
    global _step
    unwrapped = getattr(func, "func", func)
    step = unwrapped.__module__, getattr(
        unwrapped, "__qualname__", type(unwrapped).__qualname__
    )
    if step != _step:
        _step = step
        for clear_cache in _cache_clearers:
            clear_cache()
        _release_unused_memory()
    return func(*args)
