"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames.  Text is processed whole, in chunks of
bounded size inside tasks; models and plans sent to executors have a size that does not
depend on the corpus.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with the job: the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
