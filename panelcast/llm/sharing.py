"""Helpers for sending data to Python workers: broadcasting this package's objects and sizing Arrow batches."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from panelcast.llm.text import TEXT_BATCH_BYTES
from panelcast.session import limit_arrow_batches


class _PickleByValue:
    """Serializes `value` with its class definitions, which a plain broadcast would pickle only by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker loads it once and does not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def limit_arrow_batch_size(
    spark: SparkSession, batch_bytes: int = TEXT_BATCH_BYTES
) -> None:
    """Limit Arrow batches to `batch_bytes` unless already configured; the executor and its worker both hold copies."""
    limit_arrow_batches(spark, batch_bytes)
