"""Market-quote processing on Spark: ingest, speed, batch and serving layers, and analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few executor-side Python helpers are serialized with their tasks.
# Executors need numpy, pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
