"""Registry of all queries by name, for use by the CLI and notebooks."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans.fetch import queries as fetch
from reelstats.plans.history import queries as history
from reelstats.plans.insights import queries as insights
from reelstats.plans.models import queries as models
from reelstats.plans.snapshots import queries as snapshots
from reelstats.plans.warehouse import queries as warehouse
from reelstats.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (fetch, snapshots, warehouse, insights, history, streaming, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member) and inspect.getmodule(member) is module
    if not name.startswith("_")
}
