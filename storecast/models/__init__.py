"""Model families, each of which fits and forecasts all series in a single Spark job."""

import sys

from pyspark import cloudpickle

from storecast import config

# Pickle task functions by value, so executors need NumPy and Arrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(config)
