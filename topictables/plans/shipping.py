"""Support for running Python code on executors that do not have this package installed."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors can run its functions without importing it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
