"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Input column names are passed as arguments. Other columns pass through regardless of name,
  except that an output column overwrites any existing column with the same name.
- IDs may be duplicated or null. Duplicate rows are preserved unless documented otherwise.
- Empty input produces an empty result with the usual schema.
- Intermediate results are checkpointed under `spark.checkpoint.dir` to survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
