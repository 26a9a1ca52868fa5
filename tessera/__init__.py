"""tessera: Spark-native jobs for text, key/value data, table I/O, stream counts and ML.

Every job is a DataFrame, Spark SQL, Structured Streaming or pyspark.ml plan. Python
code inside tasks (pandas UDFs, mapInPandas, UDTFs) is limited to the user-function
surface in :mod:`tessera.operators.udfs`.
"""

import sys

try:
    from pyspark import cloudpickle

    # Python workers may not have this package on their path; ship its functions by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, ValueError):
    pass

__all__ = ["functions", "sources", "operators", "ml", "streaming", "plans"]
