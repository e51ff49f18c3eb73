"""Corpus table loading and document join keys that tolerate null or duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from reelkin.llm.findings import join_findings
from reelkin.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Composite sort and join key. Two rows share a key only if their ids and texts are equal.
KEY_COLUMNS = ["doc_order", "doc_hash"]

_NULL_ID_ORDER = 2**63 - 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``pages`` or ``embeddings`` from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def build_key_columns(documents: DataFrame) -> list[Column]:
    """Build non-null expressions for :data:`KEY_COLUMNS`. Null ids sort last."""
    doc_id = documents["doc_id"].cast("bigint")
    order = coalesce(doc_id, lit(_NULL_ID_ORDER))
    doc_hash = xxhash64(doc_id, documents["text"])
    return [order.alias("doc_order"), doc_hash.alias("doc_hash")]


def keyed_texts(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text``, :data:`KEY_COLUMNS` and any additional ``columns``."""
    base_columns = [col("doc_id").cast("bigint"), col("text").cast("string")]
    return documents.select(*base_columns, *build_key_columns(documents), *columns)


def filter_by_keys(documents: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Keep rows whose :data:`KEY_COLUMNS` appear in a materialised table (semi join)."""
    return join_findings(documents, stored_keys, build_key_columns(documents), "semi")


def exclude_by_keys(documents: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Drop rows whose :data:`KEY_COLUMNS` appear in a materialised table (anti join)."""
    return join_findings(documents, stored_keys, build_key_columns(documents), "anti")
