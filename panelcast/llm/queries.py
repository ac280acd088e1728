"""Queries that run each operator on a full corpus table, with digests for comparing results across runs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bpe import encode_and_decode
from panelcast.llm.forest import find_near_duplicate_vectors
from panelcast.llm.jaccard import jaccard_components
from panelcast.llm.katz import fit_katz_model, score_documents
from panelcast.llm.language import fit_language_model, with_language
from panelcast.llm.mtree import top_inner_products
from panelcast.llm.packing import tokenize_and_split, pack_pieces
from panelcast.llm.passages import strip_repeated_passages
from panelcast.llm.rows import deduplicate_by_key
from panelcast.llm.sharding import assign_balanced_shards, exact_duplicate_edges
from panelcast.llm.tables import read_corpus_table
from panelcast.llm.tokens import resolve_tokenizer_path
from panelcast.llm.toxicity import fit_toxicity_model, with_toxicity
from panelcast.llm.vectors import quantize
from panelcast.sources.folders import materialize


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate that selects one deterministic fold of the documents to hold out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the three quarters that are not `held_out`."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(4, 2)
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top `k` inner products for each vector whose id is a multiple of `query_every`.

    Embeddings are first quantized in steps of 1/64.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 64)
    )
    return top_inner_products(
        embeddings.filter(F.col("vec_id") % query_every == 0), embeddings, k
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards balanced by row count (the policy named in `law`), co-locating identical texts.

    `size` is the text's byte length plus its separator. A null text is treated as empty. `grown_shard` is null
    because, under this policy, a document's assignment after adding a shard depends on the other documents.
    """
    documents = deduplicate_by_key(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    metadata_df = materialize(
        documents.select(
            "doc_id",
            (F.length(_text_bytes()).cast("bigint") + 1).alias("size"),
            F.crc32(_text_bytes()).alias("text_crc32"),
            F.unhex(F.sha2(_text_bytes(), 256)).alias("digest"),
        )
    )
    sharded_df = metadata_df.join(
        assign_balanced_shards(metadata_df, exact_duplicate_edges(metadata_df), shards),
        "doc_id",
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of the two thirds that are not `held_out`."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(3, 1)
    )
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(3, 1))
    )
    return with_toxicity(documents, model, threshold).select(
        "doc_id", "held_out", "score", "predicted"
    )


def deduplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster vectors connected by cosine similarity >= `threshold`, and mark the first of each cluster as `kept`."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def round_trip_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode_and_decode(
        documents, resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicate_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Remove every run of `window` words that is repeated in the corpus, returning a digest of the remaining words."""
    cleaned_df = strip_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), window
    )
    space_delimited = reduce(
        lambda text, char: F.replace(text, F.lit(char), F.lit(" ")),
        "\t\n\v\f\r",
        F.col("text"),
    )
    normalized_text = F.concat_ws(
        " ", F.array_remove(F.split(space_delimited, " "), "")
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def score_fluency(spark: SparkSession, data_dir: str, order: int = 2) -> DataFrame:
    """Score each document with a Katz backoff model trained on the four fifths that are not `held_out`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(5, 1)
    model = fit_katz_model(documents.filter(~is_held_out), order)
    train_tokens = (
        F.lit(model.vocabulary.spectrum.tokens).cast("bigint").alias("train_tokens")
    )
    scores_df = score_documents(documents, model).withColumn("held_out", is_held_out)
    return scores_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Assign each document piece to a training sequence and offset, with a checksum in place of its token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        documents, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), capacity
    )
    return pack_pieces(materialize(pieces.drop("ids")), capacity)


def group_similar_documents(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Find connected components of documents whose word shingles have Jaccard similarity >= `threshold`."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width, threshold
    )
