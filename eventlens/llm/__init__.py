"""Operators that prepare text corpora for training language models.

The rest of eventlens does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors need only the dependencies installed, not this package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
