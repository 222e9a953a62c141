"""Corpus pipeline: language filtering, near-deduplication, secret redaction, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve their
input columns. Each stage's output is materialized as Parquet, so losing an executor never requires recomputing more
than part of one stage.

All stages process long texts without truncation, pass through extra columns regardless of their names, and return an
empty DataFrame for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.languages import filter_by_language, train_language_model
from turnout.llm.mixing import mix_documents
from turnout.llm.piece_model import PieceModel
from turnout.llm.queries import PIECE_MODEL, SOURCE_MIX, tokenizer_path
from turnout.llm.secret_scan import redact_secrets
from turnout.llm.sentence_pieces import encode_pieces
from turnout.llm.simhash import drop_near_duplicates
from turnout.llm.text import prepare_corpus
from turnout.scale.workspace import materialize_as_parquet

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least half in one corpus language. Null texts and texts without letters are dropped.

    The language model is trained on the input's ``lang`` column. Unlabelled rows are classified like any other, and
    duplicate rows are preserved. If there is no usable training data, log a warning and return all rows.
    """
    docs = prepare_corpus(docs)
    model = train_language_model(docs)
    if not model.languages:
        log.warning(
            "no document has both a language and a letter, so none is dropped for its language"
        )
        return docs
    return filter_by_language(docs, model)


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ``doc_id``.

    Documents are linked when their word-trigram SimHash fingerprints are within Hamming distance 2. Null texts and
    texts without words form a single cluster.
    """
    return drop_near_duplicates(prepare_corpus(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for modified texts. No rows are dropped; null texts stay null."""
    redacted_df = prepare_corpus(docs).select(
        F.struct("*").alias("row"), redact_secrets("text").alias("masked")
    )
    masked_row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.col("masked") != F.col("row.text"), F.length("masked")
        ).otherwise(F.col("row.n_chars"))
        masked_row = masked_row.withField("n_chars", n_chars)
    return redacted_df.select(masked_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Down- or upsample each source to its target. Copies keep their ``doc_id``; texts without words are dropped."""
    return mix_documents(prepare_corpus(docs), SOURCE_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids`` and their count, ``n_tokens``. Null texts have no tokens."""
    encoded_df = encode_pieces(
        prepare_corpus(docs), PieceModel.load(tokenizer_path(PIECE_MODEL))
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_first_of_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
