"""Convert raw documents to token ids: quality filtering, deduplication, decontamination, encoding.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder containing the `labels` and
`benchmark` tables, and processes the full output of the previous stage. All stages but the last
return only the `documents` columns. Null, empty and duplicate rows are handled as each operator
documents, texts are never truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from seasonbook.llm.decontamination import drop_contaminated
from seasonbook.llm.line_dedup import remove_repeated_lines
from seasonbook.llm.near_duplicates import drop_near_duplicates
from seasonbook.llm.quality_classifier import co_train
from seasonbook.llm.queries import token_ids, with_digests
from seasonbook.llm.tables import read_table
from seasonbook.workspace import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the co-trained classifier rates low-quality or toxic; none without labels."""
    model = co_train(docs, read_table(spark, sf_dir, "labels"))
    return model.score(docs).filter("kept").select(DOCUMENT_COLUMNS)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that become blank."""
    return (
        remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
        .filter((col("removed_lines") == 0) | col("text").rlike(r"\S"))
        .withColumn("n_chars", length("text").cast("long"))
        .select(DOCUMENT_COLUMNS)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold at least half of any benchmark item."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    # Materialize between the two steps so that a task never needs two Python workers at once.
    return with_digests(materialize(token_ids(docs), "token-ids"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
