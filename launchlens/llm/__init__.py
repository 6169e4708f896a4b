"""Operators that prepare text, web pages and embeddings as training data for language models.

All operators follow three conventions. Unused input columns are passed through or ignored, regardless of their
names. An output column overwrites any input column with the same name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors only need the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
