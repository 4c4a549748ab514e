"""Corpus pipeline from raw documents to token ids: language ID, line dedup, near-dedup, decontamination, encoding.

Every stage takes (spark, docs, sf_dir), where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory of the input tables. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm.decontamination import remove_contamination
from rankloom.llm.jaccard import SimilarityJoinSettings, drop_near_duplicates
from rankloom.llm.language_id import fit_language_model, filter_by_language
from rankloom.llm.line_dedup import remove_repeated_lines
from rankloom.llm.queries import encode_documents
from rankloom.llm.staging import staged
from rankloom.llm.texts import TEXT
from rankloom.sources.tables import read_table


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length(TEXT).cast(docs.schema["n_chars"].dataType)
    )


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the ``lang`` column and keep documents whose top language has a probability above 0.5.

    Null texts, empty texts and texts without letters are dropped. Rows with a null ``lang`` are still classified,
    but if every ``lang`` is null there are no labels and the result is empty. Duplicate rows get the same result.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every three-line passage that occurs earlier in the corpus, and recompute ``n_chars``.

    Documents whose resulting text is null or empty are dropped. Rows with the same id and text get the same result.
    """
    return _recompute_n_chars(remove_repeated_lines(docs).filter(F.col(TEXT) != ""))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    One row is kept per duplicate id. Rows with a null id and texts without words are not clustered and are kept.
    """
    return drop_near_duplicates(
        docs, SimilarityJoinSettings(shingle_words=5, percent=80)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the ``benchmark`` table and recompute ``n_chars``. No rows are dropped."""
    return _recompute_n_chars(
        remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into doc_id, token_ids (null for null text, empty for empty text), n_tokens and round_trip."""
    return encode_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("jaccard_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
