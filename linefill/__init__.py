"""Validation, publishing and analysis of monthly crude-oil throughput, production and rail data on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "1.0.0"

# Pickle by value the few Python helpers that run on executors, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
