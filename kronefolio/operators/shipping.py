"""Serialize Python functions so they can run on executors where this package is not installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the functions of a module or package by value, so executors do not need to import it.

    Their dependencies must also be pickled by value, or be installed on the executors (e.g. NumPy).
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
