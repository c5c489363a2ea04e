"""Queries that run each corpus operator on its full table with production settings."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)
from pyspark.sql.types import StringType

from seasonbook.llm import byte_bpe, chat, merkle, warc
from seasonbook.llm.decontamination import flag_contamination
from seasonbook.llm.documents import DOCUMENT_KEY
from seasonbook.llm.impact_index import build_index
from seasonbook.llm.jaccard_join import jaccard_join
from seasonbook.llm.language_id import fit_language_model
from seasonbook.llm.lexical_search import search
from seasonbook.llm.line_dedup import remove_repeated_lines
from seasonbook.llm.minhash import SimilarityConfig
from seasonbook.llm.near_duplicates import find_near_duplicates
from seasonbook.llm.quality_classifier import co_train
from seasonbook.llm.quality_rules import apply_quality_rules
from seasonbook.llm.tables import read_table, resolve_tokenizer_path
from seasonbook.llm.token_counts import count_tokens
from seasonbook.workspace import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, safety score and `kept` flag."""
    documents = read_table(spark, data_dir, "documents")
    model = co_train(documents, read_table(spark, data_dir, "labels"))
    return model.score(documents).select(
        "doc_id", "quality_score", "safety_score", "kept"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% of them from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", coalesce(is_held_out, lit(True))
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and verdict under certified per-language thresholds."""
    documents = read_table(spark, data_dir, "documents")
    return apply_quality_rules(documents, read_table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, whether it contains a benchmark item, and which and where."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contamination(documents, read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 80% word-bigram similarity."""
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(documents, SimilarityConfig(shingle_words=2)).drop(
        *DOCUMENT_KEY
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with an exact Jaccard join at 90% word-trigram similarity."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=3
    ).classes


def best_documents_for_items(
    spark: SparkSession, data_dir: str, k: int = 50
) -> DataFrame:
    """For every benchmark item, the documents that are most like it by BM25."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return search(index, read_table(spark, data_dir, "benchmark"), k)


def manifest_audit(documents: DataFrame, rows_to_verify: DataFrame) -> DataFrame:
    """Build a Merkle manifest of `documents` and audit `rows_to_verify` against it."""
    return (
        merkle.build_manifest(documents)
        .audit(rows_to_verify)
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            merkle.proof_digest(col("path")).alias("proof_sha256"),
            "folded_root",
            "verified",
        )
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already appeared earlier in the corpus from each text."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_lines", "removed_runs")


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back through the index and return record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive = warc.write_archive(
        pages, output_dir or new_scratch_path(spark, "archive")
    )
    records = archive.read_records(archive.index()).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return warc.resolve_revisits(records, ["payload_bytes"])


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    max_tokens: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `max_tokens`."""
    documents = read_table(spark, data_dir, "documents")
    return count_tokens(
        documents, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > max_tokens).alias("over_limit"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    encoded = token_ids(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return with_digests(encoded, tokenizer_dir).drop("ids")


def chat_round_trip(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format plain-text conversations, parse the output and return digests of the parsed content."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    formatted = chat.format_conversations(chat.with_text_parts(turns), tokenizer_path)
    return chat.digest_conversations(formatted)


def token_ids(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document as byte-level BPE token ids."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir))
    return byte_bpe.encode_documents(documents, ranks)


def with_digests(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return token ids with their count and SHA-256 digests for verifying the round trip."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir))
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        arrow_udf(_ids_sha256, StringType())("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _ids_sha256(rows: pa.Array) -> pa.Array:
    digests = [
        hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in rows
    ]
    return pa.array(digests, pa.string())
