"""Household cash-flow analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from hearthledger.operators.books import Books
from hearthledger.policy import Policy
from hearthledger.sources.rules import Rules

__all__ = ["Books", "Policy", "Rules"]

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
