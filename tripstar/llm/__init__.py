"""Operators that prepare text corpora for training language models.

Each module holds one operator on Spark DataFrames; ``jobs`` applies them to
an input folder.  Intermediate tables and files go to the shared folder that
``spark.checkpoint.dir`` names (see ``storage``).
"""

import sys

from pyspark import cloudpickle

# The functions that tasks run travel with the job, so executors need no copy of this package.
# Where they have one, token shards are written faster: its encoder stays loaded between tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
