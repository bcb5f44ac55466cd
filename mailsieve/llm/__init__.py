"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames: mixing, packing, search, toxicity, chat, sharding,
fingerprints, secret_scan, token_files, simhash, whitening, alignment and url_filter. ``queries`` applies them
to a folder of tables.
Python helpers travel to the executors with their tasks, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
