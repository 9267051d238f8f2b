"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Operators take *documents*: a DataFrame with an integer ``doc_id`` column and a ``text`` column.
Reporting operators read only these columns. Operators that filter or rewrite documents pass all
other columns through unchanged, regardless of their names. A *word* is a sequence of characters
delimited by ASCII whitespace.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
