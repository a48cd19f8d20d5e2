"""Ship the modules used inside tasks to executors that do not have this package installed."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle the module by value, not by reference, so its code ships with each task using it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
