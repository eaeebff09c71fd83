"""Preparation of text and vectors for training language models.

Each module holds one operator; ``queries`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent by value, so that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
