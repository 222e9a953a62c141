"""Operators that turn a raw text corpus into training data for language models. See README.md in this folder.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import turnout

# Serialize task functions and models by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(turnout)
