"""Prepare a text corpus for training language models.

Each module in this package implements one DataFrame operator, and ``queries`` applies them to the
tables in a data directory. ``kernels`` contains the array code that runs on executors, and
``common`` contains shared helpers. See README.md in this directory for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
