"""Operators that prepare text corpora for language-model training.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text``, ``lang``,
``source``, ...) and returns a DataFrame. ``queries`` holds one job per operator
over a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Python tasks carry the functions of this package with them, so that workers
# need only Arrow and numpy, not an installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
