"""Mobility and sentiment analytics for location check-ins and geotagged tweets, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
