"""Text corpus preprocessing for language model training.

Operators take document tables with ``doc_id`` and ``text`` columns. The following rules apply to all of
them, and each module documents any additional ones:

* Null text is treated as an empty string, and text is never truncated on read.
* Empty input produces an empty result with the usual schema.
* Other columns are never read, so they can have any name. Filters pass them through unchanged.
* Results with one row per document are deduplicated by ``doc_id``, keeping the row whose text sorts first in
  code point order. Rows with a null ``doc_id`` cannot be identified and are excluded from these results;
  filters based on these results keep those rows.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
