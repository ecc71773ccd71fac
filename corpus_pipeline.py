"""Pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Every stage takes a session, the previous stage's output and the data folder. All stages except the last preserve
their input columns. Null IDs and null values in other columns pass through, and empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from careloom.llm.byte_bpe import ByteBpe
from careloom.llm.decontamination import drop_contaminated
from careloom.llm.documents import read_documents
from careloom.llm.near_duplicates import drop_near_duplicates
from careloom.llm.quality import drop_rejected
from careloom.llm.queries import BYTE_VOCABULARY
from careloom.llm.secret_scan import redact_secrets
from careloom.llm.vocabularies import vocabulary_path
from careloom.sources.storage import stored
from careloom.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the current quality policy, including those with null or empty text."""
    return drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, using 80% similarity on five-word shingles.

    Duplicate rows are reduced to one copy. Texts without words match nothing and are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the folder's ``benchmark`` table. Texts without words are retained."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping every row and recomputing ``n_chars`` if present."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, byte-level BPE ``ids`` and ``n_tokens`` for every row. Null or empty text yields no tokens."""
    encoded = ByteBpe(spark, vocabulary_path(BYTE_VOCABULARY)).encode(docs)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the folder's ``documents``, storing each result in the cluster's shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
