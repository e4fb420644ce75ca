"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Documents have ``doc_id`` and ``text`` columns. Other columns may have any name: they are ignored,
  or passed through by operators that return the documents themselves.
- Null text is treated as empty, and text of any length is processed without truncation.
- Reports have one row per input row. Duplicate rows get identical results, and empty input produces
  an empty result with the usual schema.
- Rows with a duplicate or null ``doc_id`` are each evaluated on their own text.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
