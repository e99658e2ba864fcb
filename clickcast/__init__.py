"""Click-through-rate modelling on Spark: from raw impression logs to monitored predictions."""

import sys

from pyspark import cloudpickle

from clickcast.layout import CLICK_LOG, Layout

__all__ = ["CLICK_LOG", "Layout"]

# Pickle task functions and their helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
