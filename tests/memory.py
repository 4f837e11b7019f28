"""Measure the peak memory usage of a function call."""

import tracemalloc
from collections.abc import Callable


def measure_peak_memory(func: Callable) -> tuple:
    """Call `func` and return its result and the peak memory allocated by Python and NumPy, in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
