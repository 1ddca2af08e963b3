"""Millrace: PySpark jobs that turn raw open data into clean tables, reports, streams and models.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources`` readers
and writers, and ``ml`` the models. ``plans`` composes them into batch jobs for each dataset, and
``streaming`` into streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
