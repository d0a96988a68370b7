"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Unless noted otherwise:

- null text is treated as empty, and text is never truncated;
- the output has one row per input row, even for null or duplicate IDs;
- other columns are never read, so they cannot cause name collisions;
- empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
