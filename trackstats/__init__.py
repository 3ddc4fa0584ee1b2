"""trackstats: Spark-native analytics for a streaming-service music catalogue.

The library cleans raw track exports and reports on album release patterns, peak release months,
genre trends, track popularity, audio features and title vocabulary. Every report is a function
from DataFrames to a lazy DataFrame, so Catalyst plans each one end to end; ``trackstats.jobs``
wires the reports to the catalogue tables and to the sinks the downstream jobs read.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside Python workers (pandas UDFs, mapInPandas, applyInPandas) are shipped
# by value, so executors need not have this package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
