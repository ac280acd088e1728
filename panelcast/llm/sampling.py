"""Size-bounded stratified sampling of labelled texts for classifier training."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.arrays import release_free_memory
from panelcast.llm.rows import hash_uniform


def collect_stratified_sample(
    examples: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a stratified sample of distinct (`text`, `label`) rows, without truncating texts.

    The sample has at most `max_rows` rows and `max_bytes` of text, not counting the last row. Every label gets an
    equal share of both limits, so rare labels are kept in full. Rows with a null label or a null or empty text are
    dropped. Selection and order are deterministic, depending only on the texts and labels.
    """
    return _stratified_sample(examples, label_col, max_rows, max_bytes).toArrow()


def fit_on_sample(
    examples: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    fit_fn: Callable[[pa.Table], object],
) -> dict:
    """Run `fit_fn` on a stratified sample (see `collect_stratified_sample`) and return the fitted model's fields.

    Fitting needs many times the sample's size in memory, so it runs in the task that draws the sample and only the
    model is collected to the driver.
    """

    def fit_and_serialize(sample: pa.Table) -> pa.Table:
        pickled_fields = pickle.dumps(vars(fit_fn(sample)))
        release_free_memory()
        return pa.table({"fields": [pickled_fields]})

    sample_df = _stratified_sample(examples, label_col, max_rows, max_bytes)
    models = (
        sample_df.groupBy().applyInArrow(fit_and_serialize, "fields binary").collect()
    )
    return (
        pickle.loads(models[0].fields)
        if models
        else vars(fit_fn(sample_df.limit(0).toArrow()))
    )


def _stratified_sample(
    examples: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    valid_df = examples.select("text", F.col(label_col).alias("label")).filter(
        "label IS NOT NULL AND text != ''"
    )
    load_ratio = F.greatest(
        F.count("*") / max_rows, F.sum(F.octet_length("text")) / max_bytes
    )
    # The sample cannot contain more labels than rows, so this limit bounds the broadcast size.
    loads_df = (
        valid_df.groupBy("label")
        .agg(load_ratio.alias("load"))
        .orderBy(F.desc("load"), "label")
        .limit(max_rows)
    )
    excess_df = loads_df.select(
        "label",
        (F.col("load") * F.count("*").over(Window.partitionBy())).alias("excess"),
    )
    key = hash_uniform("text") * F.greatest("excess", F.lit(1.0))
    sampled = (
        valid_df.join(F.broadcast(excess_df), "label")
        .select("text", "label", key.alias("turn"))
        .filter("turn < 1")
    )
    preceding_rows = Window.orderBy("turn", "label", "text").rowsBetween(
        Window.unboundedPreceding, -1
    )
    within_limits = (F.count("*").over(preceding_rows) < max_rows) & (
        F.coalesce(F.sum(F.octet_length("text")).over(preceding_rows), F.lit(0))
        < max_bytes
    )
    return (
        sampled.distinct()
        .withColumn("fits", within_limits)
        .filter("fits")
        .select("text", "label")
    )
