"""Ship task-side code with the task instead of installing the package on executors.

Functions that run inside Python workers (pandas UDFs, ``mapInPandas`` and
``applyInPandasWithState`` bodies) are normally pickled by reference, so every
executor would need ``carebook`` importable.  Registering their modules with
cloudpickle's ``register_pickle_by_value`` sends the code itself.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
