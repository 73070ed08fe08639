"""Operators that turn raw documents into training data for language models.

This package is optional: nothing else in the library imports it. See README.md in this directory
for the operators and their shared conventions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
