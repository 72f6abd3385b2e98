"""Spark jobs that mirror, ingest, clean and report on periodic statistical data.

``statmill.jobs`` lists the runnable jobs; ``statmill.operators`` and ``statmill.sources`` provide
the DataFrame functions they are built from.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
