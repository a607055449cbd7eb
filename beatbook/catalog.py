"""Registry of all named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from beatbook.analytics import queries as analytics
from beatbook.evaluation import queries as evaluation
from beatbook.learning import queries as learning
from beatbook.plans import queries as plans
from beatbook.quality import queries as quality
from beatbook.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (plans, analytics, quality, learning, evaluation, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
