"""Versioned code lists on Spark: from release workbooks to stored tables, history and audits."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
