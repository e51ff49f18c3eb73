"""Five-stage pipeline that converts raw documents into token shards for training.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last returns only the ``documents`` columns. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit

from reelkin.llm import decontamination, language, mixing, simhash, token_shards
from reelkin.llm.documents import DOCUMENT_COLUMNS, filter_by_keys, read_corpus_table
from reelkin.session import get_session
from reelkin.sources import folders
from reelkin.sources.runs import Run
from reelkin.sources.scratch import create_scratch_folder
from reelkin.sources.tables import table_path

# Minimum fraction of a document's words that must be attributed to known languages.
MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and drop texts mostly in unknown languages.

    Null texts and texts without letters are always dropped. If no document is labelled, no other
    filtering is applied.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    predictions = language.identify_languages(docs.select(*DOCUMENT_COLUMNS), model)
    known_share = aggregate("languages.share", lit(0.0), lambda acc, share: acc + share)
    return predictions.filter(known_share >= MIN_LANGUAGE_SHARE).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id from each group."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents sampled for a mixture balanced by source, language and topic."""
    sampled = mixing.balanced_mixture(docs).filter(col("n_copies") > 0)
    return filter_by_keys(docs.select(*DOCUMENT_COLUMNS), sampled)


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids to shards, then read back each document's location and checksum.

    Output is staged and committed only once complete. Output committed by an earlier attempt is
    reused.
    """
    folder = folder or f"{create_scratch_folder(spark, 'tokens')}/shards"
    if not folders.is_finished(spark, folder):
        staging_path = f"{folder}.draft-{folders.unique_suffix()}"
        token_shards.write_shards(docs, staging_path)
        folders.commit_staged_path(spark, staging_path, folder)
    return token_shards.read_documents(spark, folder, with_ids=False)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final table.

    Each stage writes a Parquet table named after it, which the next stage reads, and token files
    go to ``shards``. Everything is written under ``output``, or by default to a scratch folder
    that lasts until the application ends. The run report records each stage's document count.

    Rerunning with the same ``output`` resumes after the last completed stage. Resuming fails if
    the documents or the benchmark have changed.
    """
    job = Run(spark, output, "corpus_pipeline", stages=[name for name, _ in STAGES])
    for table in ("documents", "benchmark"):
        job.pin_input(table, table_path(sf_dir, table))
    docs = read_corpus_table(spark, sf_dir)
    n_documents = {"input": docs.count()}
    for name, stage in STAGES:
        options = {"folder": job.path("shards")} if stage is write_token_shards else {}
        docs = job.table(name, partial(stage, spark, docs, sf_dir, **options))
        n_documents[name] = docs.count()
    job.report(n_documents=n_documents)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents and benchmark"
    )
    parser.add_argument(
        "output", help="folder for the stages' tables and the token shards"
    )
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.data_dir, arguments.output).show()
