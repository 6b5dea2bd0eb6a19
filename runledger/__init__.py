"""Spark jobs that plan, catalogue and audit large campaigns of seeded simulation runs."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
