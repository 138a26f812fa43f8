"""Operators that turn a web corpus into training data for language models.

`queries` applies the operators to a directory of tables. The package's code is pickled by value and shipped with
each task, so executors need NumPy, PyArrow and `tokenizers` installed, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
