"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (or vectors):
language identification, token counts, line deduplication, toxicity scores,
near-duplicate groups by shingle sets and by fingerprints, secret scans, exact
vector search, piece encoding, benchmark decontamination, personal data, the trie
of conversations and periodic runs.  ``queries`` applies them to a
folder of tables.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python workers; ship them by value so
# that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
