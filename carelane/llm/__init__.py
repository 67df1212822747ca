"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents (or of vectors): a function from
DataFrame to DataFrame that never gathers the corpus in one task or on Spark's driver.
``queries`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Executors need not have this package installed: its functions travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
