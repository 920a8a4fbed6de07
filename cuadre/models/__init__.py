"""Forecasting, index and scoring models fitted on sales data.

Spark first aggregates sales by product, region, month or day. Models are fitted on the aggregates.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's few NumPy functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
