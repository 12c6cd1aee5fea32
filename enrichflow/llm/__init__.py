"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and the thin query that
applies it to the tables of a folder.  Nothing else in the library imports this package.

Functions of this package that run inside Spark tasks are sent along with the job, so the
executors need numpy and pyarrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
