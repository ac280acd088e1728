"""Registry of all jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from panelcast.plans import (
    datasets,
    end_to_end,
    evaluation,
    features,
    holdout,
    indicators,
    ingestion,
    market,
    network,
    panel,
    prediction,
    quantiles,
    registered_runs,
    training,
)
from panelcast.streaming import feeds, live

_PREPARATION_MODULES = (ingestion, panel, indicators, features, market, datasets)
_FORECASTING_MODULES = (training, holdout, prediction, network, evaluation, quantiles)
JOB_MODULES = (
    end_to_end,
    registered_runs,
    *_PREPARATION_MODULES,
    *_FORECASTING_MODULES,
    feeds,
    live,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
