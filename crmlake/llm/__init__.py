"""Operators that prepare text, chats and embeddings for training language models.

Functions of this package that run inside Spark's Python workers travel to the
executors with the job, so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
