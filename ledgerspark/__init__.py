"""Turn noisy bank-transaction files into a categorized, query-ready table with Spark."""

import sys

from pyspark import cloudpickle

from ledgerspark.embedding.hosted import HostedModel
from ledgerspark.embedding.service import EmbeddingService
from ledgerspark.jobs.categorize import RunSettings, categorize
from ledgerspark.learning.classifier import NetworkSettings
from ledgerspark.runtime import build_session
from ledgerspark.sources.store import Store

__all__ = [
    "EmbeddingService",
    "HostedModel",
    "NetworkSettings",
    "RunSettings",
    "Store",
    "build_session",
    "categorize",
]

# Pickle task functions by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
