"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnscore.plans.intake import loading, preparation, profiling, publishing
from txnscore.plans.modelling import experiments, training
from txnscore.plans.quality import evaluation, explanation, monitoring, topic_audit
from txnscore.plans.serving import investigation, scoring, streams

_MODULES = (
    loading,
    publishing,
    profiling,
    preparation,
    training,
    experiments,
    evaluation,
    explanation,
    monitoring,
    topic_audit,
    scoring,
    streams,
    investigation,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
