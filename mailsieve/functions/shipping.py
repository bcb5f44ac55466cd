"""Ship the Python helpers of UDF-defining modules to executors by value.

Executors then need only PySpark itself, not an installed copy of this package; a cluster that does
install the package behaves the same.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
