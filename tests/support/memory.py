"""Helpers for measuring Python and NumPy memory usage."""

import tracemalloc


def measure_peak_bytes(func):
    """Call `func` and return its peak memory allocation in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
