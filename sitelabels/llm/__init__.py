"""Text corpus preparation for language-model training: filtering, deduplication, redaction and tokenization.

All operators take documents with an integer `doc_id` and a `text` column, and follow these conventions:

- Null text is treated as empty, and long texts are never truncated.
- Documents are ordered by `doc_id`, nulls last. Different texts with the same id are distinct documents, ordered
  by text hash. Rows with the same id and text count as one document, and each receives that document's result.
- Empty input produces empty output.
- Other columns never affect the result. An operator that adds columns overwrites existing columns of the same
  name and preserves the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
