"""Preparation of text corpora for language-model training.

Functions of this package travel to the workers by value, so the workers need
no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
