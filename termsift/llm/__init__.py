"""Operators that prepare text corpora for training language models.

Functions that run inside tasks travel with their code, so workers need only
numpy and pyarrow, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
