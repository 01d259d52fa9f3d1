"""Preparation of text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel to them with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
