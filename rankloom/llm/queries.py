"""Predefined corpus queries over a directory of ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm.decontamination import mark_contamination
from rankloom.llm.jaccard import SimilarityJoinSettings, find_similarity_components
from rankloom.llm.katz import fit_katz_model
from rankloom.llm.language_id import fit_language_model
from rankloom.llm.line_dedup import mark_repeated_lines
from rankloom.llm.pieces import PieceModel
from rankloom.llm.quality import document_statistics, fit_quality_model
from rankloom.llm.sampling import LABEL, resolve_binary_labels
from rankloom.llm.secret_scan import RANDOM, find_secrets
from rankloom.llm.staging import staged
from rankloom.llm.texts import DOC_ID, TEXT
from rankloom.llm.top_k import VEC_ID, VECTOR, quantize_vector, find_top_inner_products
from rankloom.llm.toxicity import fit_toxicity_model
from rankloom.sources.tables import read_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(DOC_ID, TEXT)


def _count(array_col: Column | str) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("long")


def _is_held_out(num_folds: int, fold_index: int) -> Column:
    """Return whether a document is in the fold held out from training."""
    return (
        F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % num_folds == fold_index
    ).alias("held_out")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select(DOC_ID, F.col(label_col).alias(LABEL))
    )


def _predict_held_out(df: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored_df = df.select(DOC_ID, held_out, score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out one of five folds from training."""
    docs_df = _read_documents(spark, data_dir)
    held_out = _is_held_out(5, 0)
    model = fit_toxicity_model(
        docs_df, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _predict_held_out(docs_df, held_out, model.score())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high-quality prose, holding out one of three folds from training."""
    docs_df = _read_documents(spark, data_dir)
    held_out = _is_held_out(3, 1)
    stats_df = staged(
        docs_df.select(DOC_ID, document_statistics().alias("statistics")), "statistics"
    )
    labels_df = resolve_binary_labels(
        _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _predict_held_out(
        stats_df, held_out, fit_quality_model(stats_df.join(labels_df, DOC_ID)).score()
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, holding out one of four folds from training."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions_df = docs_df.select(
        DOC_ID, fit_language_model(docs_df.filter(~held_out)).predict().alias("verdict")
    )
    return predictions_df.select(
        DOC_ID, held_out, F.col("verdict.language").alias("lang_pred"), "verdict.score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz model, holding out one of seven folds from training."""
    docs_df = _read_documents(spark, data_dir)
    held_out = _is_held_out(7, 2)
    model = fit_katz_model(docs_df.filter(~held_out))
    train_tokens = F.lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    return model.score(docs_df).select(
        DOC_ID, held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with three-word shingle Jaccard similarity >= 0.9."""
    return find_similarity_components(
        _read_documents(spark, data_dir),
        SimilarityJoinSettings(shingle_words=3, percent=90),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, count the words covered by a benchmark item's 10-grams and hash the matching item ids."""
    marked_df = mark_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return marked_df.select(DOC_ID, "contamination.*").select(
        DOC_ID,
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line passages that occur earlier in the corpus, and count the lines removed from each document."""
    marked_df = mark_repeated_lines(_read_documents(spark, data_dir)).select(
        DOC_ID, "dedup.*"
    )
    return marked_df.select(
        DOC_ID, TEXT, "n_lines", _count("removed_lines").alias("n_removed")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th vector, quantizing to steps of 1/256."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        VEC_ID, quantize_vector("embedding").alias(VECTOR)
    )
    return find_top_inner_products(
        vectors_df.filter(F.col(VEC_ID) % 50 == 0), vectors_df
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, return counts and a digest of pattern-matched secrets, plus all spans as ``kind:start:end``."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"] == kind)

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(_read_documents(spark, data_dir)).select(
        DOC_ID,
        *(
            _count(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(
            format_spans(F.filter("secrets", lambda secret: secret["kind"] != RANDOM)),
            256,
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def encode_documents(docs_df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Tokenize documents with SentencePiece.

    Returns doc_id, token_ids, n_tokens (0 for null text) and round_trip (whether the ids decode to the original text).
    """
    encoded_df = docs_df.select(
        DOC_ID, PieceModel.load(model_file).encode_checked().alias("pieces")
    )
    return encoded_df.select(
        DOC_ID,
        "pieces.token_ids",
        _count("pieces.token_ids").alias("n_tokens"),
        "pieces.round_trip",
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, with a round-trip check."""
    return encode_documents(_read_documents(spark, data_dir), model_file)
