"""Operators that turn a table of documents into training data for language models.

They accept any DataFrame with a text column. Operators that compare documents also require an integer
id column. Output columns replace existing columns of the same name; all other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
