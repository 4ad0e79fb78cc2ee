"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. The package's ``README.md`` lists the
operators, and :mod:`clickhub.llm.queries` applies each of them to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
