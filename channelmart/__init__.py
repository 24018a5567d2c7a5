"""A PySpark warehouse for posts and images from public messaging channels.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources`` readers
and writers. ``plans`` and ``streaming`` compose them into restartable jobs, ``vision`` and ``learning``
add models, and ``queries`` provides single-call entry points that run on a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
