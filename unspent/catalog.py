"""Registry of all public query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from unspent.learning import queries as learning
from unspent.models import queries as models
from unspent.plans import queries as plans
from unspent.quality import queries as quality
from unspent.reports import queries as reports
from unspent.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (models, reports, quality, plans, streaming, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
