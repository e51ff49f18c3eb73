"""Queries that run the corpus operators on full tables in a data directory, with production settings."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from reelkin.llm import (
    decontamination,
    embeddings,
    files,
    language,
    mixing,
    pii,
    simhash,
    substrings,
    token_shards,
    warc,
)
from reelkin.llm.documents import KEY_COLUMNS, read_corpus_table
from reelkin.sources.scratch import create_scratch_folder

SECRET_CONF_KEY = "spark.reelkin.pseudonym_secret"

_DEMO_SECRET = "for trials only"


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC, deduplicating large payloads, and read back each record's metadata."""
    output_dir = output or f"{create_scratch_folder(spark, 'warc')}/archives"
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_warc(spark, files.data_folder(output_dir), with_content=False)
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.simhash_groups(read_corpus_table(spark, data_dir))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(
        read_corpus_table(spark, data_dir), benchmark
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the secret from the session config."""
    secret = spark.conf.get(SECRET_CONF_KEY, _DEMO_SECRET)
    if secret == _DEMO_SECRET:
        warnings.warn(
            f"Anyone can reverse these pseudonyms: set {SECRET_CONF_KEY}", stacklevel=2
        )
    pseudonymised = pii.pseudonymise(read_corpus_table(spark, data_dir), secret)
    n_replaced = array_size("pseudonyms").alias("n_replaced")
    return pseudonymised.select("doc_id", "text", n_replaced, "pseudonyms")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict languages for all documents, training on two thirds and marking the rest ``held_out``."""
    fold = crc32(col("doc_id").cast("string")) % 3
    documents = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", "lang", fold.eqNullSafe(1).alias("held_out")
    )
    model = language.fit_languages(documents.filter(~col("held_out")))
    predictions = language.identify_languages(documents.drop("lang"), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate earlier text, and hash the remaining text."""
    deduplicated = substrings.remove_repeats(read_corpus_table(spark, data_dir))
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalized_text), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated rate in a balanced mixture and whether it was sampled."""
    return mixing.balanced_mixture(read_corpus_table(spark, data_dir)).drop(
        *KEY_COLUMNS
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label and its cluster's smallest id."""
    return embeddings.embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def sharded_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token shards and read back each document's metadata."""
    output_dir = output or f"{create_scratch_folder(spark, 'tokens')}/shards"
    token_shards.write_shards(read_corpus_table(spark, data_dir), output_dir)
    return token_shards.read_documents(spark, output_dir, with_ids=False)
