"""Operators that turn raw documents and web pages into training data.

Each module holds one operator over a DataFrame; ``queries`` applies them, with
production settings, to the ``documents``, ``pages`` and ``benchmark`` tables of
a folder.  Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Ship these functions with each job, so that executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
