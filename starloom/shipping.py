"""Lets executors run this package's Python helpers without having the package installed."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors can run its functions without importing it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
