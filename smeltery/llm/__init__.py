"""Operators that turn crawled pages and documents into training data for language models.

All operators follow the same conventions:

- Operators that add columns preserve the existing ones, overwriting any with the same name.
- Null text is treated as empty. Duplicate rows and rows with a null id are processed normally.
- Texts are processed whole. Task memory scales with the longest text, not with corpus size.
- Intermediate tables are written under ``spark.checkpoint.dir`` to tolerate executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
