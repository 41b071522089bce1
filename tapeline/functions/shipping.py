"""Send the code of Python task helpers with the tasks themselves.

Helpers that run inside Python workers are pickled by value, so executors do
not need this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(*module_names: str) -> None:
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
