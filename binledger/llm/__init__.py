"""Preparation of text corpora for language-model training: filters, scans, de-duplication, mixing, output."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors with the job, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
