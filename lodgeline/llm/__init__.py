"""Prepare text corpora for language model training: extraction, filtering, deduplication and packing.

Operators take and return DataFrames. Columns added by an operator overwrite input columns with the same
names; all others pass through unchanged. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
