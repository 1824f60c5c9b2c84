"""tidewatch: shipment delay-risk analytics as Spark DataFrame jobs.

Every public operator takes DataFrames (or a table folder) and returns a
DataFrame whose plan Catalyst optimises; nothing is collected to the driver
except one-row control values (e.g. a quality gate verdict) when a job must
branch on them.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python helpers of this package run inside Spark tasks (Arrow-batched UDFs and
# partition folds); pickling them by value means executors need no install.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
