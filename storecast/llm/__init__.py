"""Text corpus preparation for language-model training: filtering, deduplication, redaction, mixing and tokenization.

Operators take and return DataFrames. By default they read the ``doc_id`` (integer) and ``text`` columns. A *word* is
a sequence of characters delimited by ASCII whitespace. Columns added by an operator overwrite input columns with the
same name, and all other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
