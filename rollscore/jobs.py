"""Registry of all jobs that run on a warehouse directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollscore.plans import (
    deliveries,
    estimates,
    evaluation,
    feeds,
    persons,
    quality,
    runs,
    scores,
    targeting,
    turnout,
)
from rollscore.streaming import ballots
from rollscore.streaming import scores as live_scores

_MODULES = (
    scores,
    runs,
    deliveries,
    quality,
    turnout,
    estimates,
    evaluation,
    targeting,
    feeds,
    persons,
    live_scores,
    ballots,
)

# A job is any public function in these modules whose first parameters are ``(spark, data_dir)``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
