"""Preparing text corpora for training language models, as Spark jobs.

One module per operation; :mod:`strata.llm.queries` applies each to a table.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code: executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
