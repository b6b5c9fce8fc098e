"""End-of-day equity data on Apache Spark: ingestion, indicators, models and reports."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run inside tasks by value, so the package does not need to
# be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
