"""Credit-portfolio analytics on Spark: features, default models, forecasts and risk views."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so executors need numpy, pandas and
# pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
