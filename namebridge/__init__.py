"""Link noisy company names to a company register using Apache Spark."""

import sys

from pyspark import cloudpickle

from namebridge.functions.cleaning import Cleaning
from namebridge.functions.trees import TreeSettings
from namebridge.linker import Linker, LinkerModel
from namebridge.operators.costs import Costs
from namebridge.operators.decisions import SimilarityLinker
from namebridge.operators.index import BlockingIndex
from namebridge.operators.readings import Readings
from namebridge.operators.register import NO_MATCH
from namebridge.operators.tfidf import GramSettings

__all__ = [
    "NO_MATCH",
    "BlockingIndex",
    "Cleaning",
    "Costs",
    "GramSettings",
    "Linker",
    "LinkerModel",
    "Readings",
    "SimilarityLinker",
    "TreeSettings",
]

# Pickle the few functions that run inside tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
