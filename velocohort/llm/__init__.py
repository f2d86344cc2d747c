"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents (or of embedding
vectors): token counts, replacement of personal data, exact and near
deduplication, secret and licence scans, quality scores, sub-word encoding and
packing into training sequences. ``reports`` applies them to a folder of
Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry this package's code, so a cluster needs no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
