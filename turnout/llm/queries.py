"""Run the corpus operators with production settings on a folder of ``documents``, ``labels`` and ``embeddings`` tables.

Queries that train a model hold out one fold of the documents, selected by a checksum of the id, and flag it in the
output for evaluation. Vocabulary files are loaded from the ``TOKENIZER_DIR`` folder.
"""

import os
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.errors import SettingsError
from turnout.llm.alignment import document_alignments
from turnout.llm.divergence import audit_sources
from turnout.llm.embedding_dedup import find_near_duplicate_vectors
from turnout.llm.languages import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from turnout.llm.mixing import MixSettings, plan_mix
from turnout.llm.personal_data import find_personal_data, train_personal_data
from turnout.llm.personal_patterns import BASE_KINDS
from turnout.llm.piece_model import PieceModel
from turnout.llm.quality import quality_score, train_quality
from turnout.llm.secret_scan import BASE_RULES, find_secrets
from turnout.llm.sentence_pieces import encode_pieces
from turnout.llm.simhash import near_duplicate_groups
from turnout.llm.text import prepare_corpus, sanitise_text
from turnout.llm.token_ids import Vocabulary, as_32_bits, write_token_records
from turnout.llm.tokenizer_pair import TokenizerPair
from turnout.llm.toxicity import toxicity_score, train_toxicity
from turnout.llm.training import labelled_sample
from turnout.llm.voronoi_join import quantise, top_k_join
from turnout.scale.workspace import create_scratch_dir

PIECE_MODEL = "piece_bpe_32k.model"
RECORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 1
SOURCE_MIX = MixSettings(weights=(5, 2, 1), volume=1.0, max_epochs=3)
MAX_TOXICITY_EXAMPLES = 50_000
MAX_QUALITY_EXAMPLES = 10_000
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_corpus(spark.read.parquet(f"{folder}/documents.parquet"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on an 80% split of the documents."""
    return train_language_model(docs.filter(~in_fold(5, 0)))


def sentence_piece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ``ids``, its token count, and whether decoding restores the text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = read_documents(spark, folder).select(
        "doc_id", "text", F.xxhash64(sanitise_text("text")).alias("digest")
    )
    return encode_pieces(docs, model, decoded="restored").selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "xxhash64(restored) = digest AS round_trip",
    )


def token_records(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as binary token id records, then read them back and return each record's metadata."""
    vocabulary = Vocabulary.load(
        tokenizer_path(RECORD_VOCABULARY, tokenizer_dir), END_ID
    )
    store = write_token_records(
        read_documents(spark, folder), vocabulary, create_scratch_dir(spark, "records")
    )
    id_bytes = vocabulary.id_type.itemsize
    return store.read(
        convert=partial(as_32_bits, id_type=vocabulary.id_type)
    ).selectExpr(
        "key AS doc_id",
        f"start DIV {id_bytes} AS start",
        f"length DIV {id_bytes} AS n_tokens",
        "crc32(payload) AS ids_crc32",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary language, that language's share of the text, and all detected languages."""
    docs = read_documents(spark, folder)
    predictions = docs.select(
        "doc_id",
        identify_languages("text", train_corpus_language_model(docs)).alias("verdict"),
    )
    return predictions.select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        F.col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        F.array_join("verdict.mixture.lang", ",").alias("languages"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on at most ``MAX_TOXICITY_EXAMPLES`` labels."""
    docs = read_documents(spark, folder)
    held_out = in_fold(3, 1)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    model = train_toxicity(
        labelled_sample(docs, labels, "toxic", MAX_TOXICITY_EXAMPLES)
    )
    return _classify_documents(
        docs, held_out, toxicity_score("text", model), TOXICITY_THRESHOLD
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's fraction of good text, training on at most ``MAX_QUALITY_EXAMPLES`` labels."""
    docs = read_documents(spark, folder)
    held_out = in_fold(5, 0)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    model = train_quality(
        labelled_sample(docs, labels, "quality", MAX_QUALITY_EXAMPLES)
    )
    return _classify_documents(
        docs, held_out, quality_score("text", model), QUALITY_THRESHOLD
    )


def _classify_documents(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus counts and a digest for kinds without a checksum."""
    spans_df = read_documents(spark, folder).select(
        "doc_id", find_secrets("text").alias("found")
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return _summarize_spans(
        spans_df, F.filter("found", lambda span: span["kind"].isin(*kinds)), kinds
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus counts and a digest for those marked ``certain``."""
    docs = read_documents(spark, folder)
    spans_df = docs.select(
        "doc_id", find_personal_data("text", train_personal_data(docs)).alias("found")
    )
    return _summarize_spans(
        spans_df, F.filter("found", lambda span: span["certain"]), BASE_KINDS
    )


def _summarize_spans(
    spans_df: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id", *map(count_spans, kinds), digest, format_spans("found").alias("spans")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count at cosine 0.95, its group, and the audited recall with its 95% lower bound."""
    groups = find_near_duplicate_vectors(
        spark.read.parquet(f"{folder}/embeddings.parquet")
    )
    return groups.rows.withColumns(
        {
            "audited_recall": F.lit(groups.recall),
            "recall_floor": F.lit(groups.recall_floor),
        }
    )


def embedding_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbours by quantised inner product for each vector whose id is divisible by 100."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = embeddings.select(
        F.col("vec_id").alias("id"), quantise("embedding", 1_024).alias("vector")
    )
    return top_k_join(vectors.filter("id % 100 = 0"), vectors, k=10)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(read_documents(spark, folder), SOURCE_MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from every other source and its 200 most overrepresented terms, per language."""
    return audit_sources(read_documents(spark, folder))


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    pair = TokenizerPair.load(
        tokenizer_path(BYTE_VOCABULARY, tokenizer_dir),
        tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    return document_alignments(read_documents(spark, folder), pair)
