"""Ratewake: a governed Bronze, Silver and Gold warehouse on Spark for studying policy-rate changes."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python tasks by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
