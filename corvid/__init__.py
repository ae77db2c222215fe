"""corvid: text retrieval, link analysis and regression as Spark DataFrame jobs.

The package is organised by role:

- ``functions``  column expressions (tokenizer, markup parsing, number parsing)
- ``sources``    readers and writers for tables and delimited text files
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      end-to-end jobs that read named tables from a folder
- ``streaming``  Structured Streaming versions of the maintained results
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (Arrow-batched pandas functions) are
# shipped with their code, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
