"""Text-corpus operators for language-model training data: sharding, token counts,
duplicates, toxicity, licences, benchmark overlap, HTML text.

Each module holds one operator that takes DataFrames and column names; ``jobs``
applies them to the ``documents`` and ``pages`` tables of a folder. Nothing
outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them: workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
