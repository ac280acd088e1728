"""Raw documents to packed training sequences: filter, deduplicate, tokenize and pack.

Each stage takes the Spark session, the output of the previous stage, and the directory of the input tables used
to train the two classifiers. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.jaccard import jaccard_components
from panelcast.llm.language import (
    UNDETERMINED_LANGUAGE,
    fit_language_model,
    predict_language,
)
from panelcast.llm.packing import tokenize_and_split, pack_pieces
from panelcast.llm.passages import strip_repeated_passages
from panelcast.llm.rows import deduplicate_by_key, anti_join_ids
from panelcast.llm.tables import read_corpus_table
from panelcast.llm.tokens import resolve_tokenizer_path
from panelcast.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    predict_toxicity,
)
from panelcast.sources.folders import resolve_output_folder, materialize_compacted
from panelcast.sources.tables import write_table

# A text that mixes two languages still scores about 0.5 for one of them.
MIN_LANGUAGE_SCORE = 0.4
# Executor memory usage has grown over four stages before tokenization, so use a small cache at the cost of speed.
_TOKEN_CACHE_BYTES = 8 << 20


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below `MIN_LANGUAGE_SCORE` for every language."""
    prediction = predict_language(
        spark, fit_language_model(read_corpus_table(spark, sf_dir, "documents"))
    )
    return docs.filter(
        (prediction.lang_pred != UNDETERMINED_LANGUAGE)
        & (prediction.score >= MIN_LANGUAGE_SCORE)
    )


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents predicted to be toxic. Null text is scored as an empty string."""
    training_dfs = [
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    ]
    return docs.filter(
        predict_toxicity(spark, fit_toxicity_model(*training_dfs)) < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicate documents: the one with the smallest `doc_id`.

    Documents with no words never match and are kept. Rows with a null `doc_id` are dropped.
    """
    unique_df = deduplicate_by_key(docs, "doc_id", "text", keep_others=True)
    duplicate_ids = materialize_compacted(
        jaccard_components(unique_df).filter("doc_id != component_id").select("doc_id")
    )
    return anti_join_ids(unique_df, duplicate_ids)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update `n_chars`, and drop documents that become empty as a result."""
    stripped_df = strip_repeated_passages(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        stripped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token `ids`, its `sequence_id` and its `offset` in that sequence."""
    pieces_df = tokenize_and_split(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        cache_bytes=_TOKEN_CACHE_BYTES,
    )
    # Write to Parquet so that column pruning lets each packing round read the lengths without the token ids.
    return pack_pieces(
        write_table(pieces_df, resolve_output_folder(spark, None), "pieces")
    )


STAGES = [
    ("language_id", filter_by_language),
    ("toxicity", filter_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents table, writing each stage's output as a Parquet table in `output_dir`."""
    folder = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), folder, name)
    return docs
