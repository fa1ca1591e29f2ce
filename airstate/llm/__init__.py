"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, they take documents with an integer ``doc_id`` and a ``text`` column,
ignore all other columns, treat null text as empty and return an empty result for empty input.
Nothing else in ``airstate`` depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed. This requires task code
# to import names rather than modules, and to use nothing from the rest of ``airstate``.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
