"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is always treated
as an empty string. An operator either adds columns to its input, replacing any of the same name, or
returns a separate DataFrame that does not depend on the other input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
