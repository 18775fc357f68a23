"""Load, clean, tag and analyse the social-media posts of news outlets on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks,
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
