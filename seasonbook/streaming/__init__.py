"""Restartable Structured Streaming versions of the jobs.

Each stream has its own directory for its checkpoint and tables. By default it processes all
available data and stops, which suits scheduled runs; given a trigger interval, it keeps running.

Rows can arrive months late and must still be counted, so watermarks never drop rows or expire
state. Micro-batches replayed after a restart take effect exactly once, through either Spark's file
sink or an idempotent write.
"""

import sys

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
