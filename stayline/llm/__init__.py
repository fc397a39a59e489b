"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text``, and follows these conventions:

- Reports have one row per input row, so empty input produces an empty report.
- Null text is treated as an empty string. Texts are never truncated.
- Other columns are only read when named in an argument, so their names cannot cause collisions.
- A null ``doc_id`` is preserved, and sorts last when documents are ranked.
"""

from pyspark import cloudpickle

import stayline

# Serialise this package's code with each task, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(stayline)
