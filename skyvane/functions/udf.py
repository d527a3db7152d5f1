"""Make a module's Python UDFs self-contained for the executors.

Functions of a registered module are pickled by value, so executors run them
even when the package is not installed there (it can still be shipped with
``--py-files``).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the named module's functions by value for the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
