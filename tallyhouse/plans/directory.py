"""Registry of plans by name, used by the CLI."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from tallyhouse.plans import calendars, estate, monitoring, revenue, schema, segments

Plan = Callable[..., DataFrame]


def _is_plan(function: Callable) -> bool:
    is_public = not function.__name__.startswith("_")
    return is_public and inspect.getfullargspec(function).args == ["spark", "source"]


def _discover_plans() -> Iterator[Plan]:
    for package in (calendars, revenue, segments, monitoring, schema, estate):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for _, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if function.__module__ == module.name and _is_plan(function):
                    yield function


PLANS: dict[str, Plan] = {plan.__name__: plan for plan in _discover_plans()}
