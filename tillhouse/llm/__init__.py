"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

* null text is treated as empty, and a null id is treated as the largest id;
* ids need not be unique, and duplicate rows each get the same result;
* empty input produces an empty result with the same output schema;
* extra columns are passed through or ignored regardless of name, and an output column overwrites
  an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need numpy and pyarrow, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
