"""Pipeline that turns raw documents into training-ready token ids.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. Every stage handles empty input, nulls in any column,
duplicate rows and arbitrarily named extra columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from coverbook.llm import decontamination, pieces, simhash
from coverbook.llm.jobs import PIECE_MODEL, read_table
from coverbook.llm.language import LanguageModel
from coverbook.llm.secret_scan import SecretScanner
from coverbook.sources.scratch import materialize

# Minimum language score to keep a document. An even mix of two known languages passes.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in ``lang`` or contain no letters.

    The ``lang`` column is left unchanged and may be null. If no document is labeled, the model
    cannot be trained and only documents without letters, including null or empty text, are dropped.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\pL"))
    return _filter_documents(
        model.identify(_with_document_struct(docs)), col("score") >= MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the content overlaps the corpus benchmark."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    annotated_df = decontamination.find_contamination(
        _with_document_struct(docs), benchmark_df
    )
    return _filter_documents(annotated_df, ~col("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and recompute ``n_chars``."""
    redacted_df = SecretScanner.fit(docs).redact(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding the ``piece_ids``, ``n_pieces`` and ``round_trip`` columns."""
    return pieces.encode(docs, PIECE_MODEL)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_document_struct(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest the full row in a struct so outputs cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def _filter_documents(annotated_df: DataFrame, condition: Column) -> DataFrame:
    return annotated_df.where(condition).select("document.*")
