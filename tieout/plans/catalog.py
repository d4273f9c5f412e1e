"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tieout.plans import (
    amounts,
    csv_reports,
    deliveries,
    estimates,
    history,
    learned,
    matching,
    multi_source,
    quality,
    snapshot_diffs,
    streams,
    summaries,
)

_PLAN_MODULES = (
    csv_reports,
    snapshot_diffs,
    summaries,
    amounts,
    quality,
    deliveries,
    matching,
    multi_source,
    history,
    streams,
    estimates,
    learned,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _PLAN_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
