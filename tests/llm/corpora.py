"""Small test corpora. All words, numbers and addresses are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "th er ing sh ou wh ble st ed an".split(),
    "south": "ción ñe que ll os ía ra do ez mi".split(),
    "east": "ко ля ни ст ра же ду пр ов ть".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_order doc_hash fingerprint node root component_id cell content family vector n_links "
    "spans words start file payload original_id n_tokens rate topic leaks row score languages"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "1234 !!! ...",
    "It's 12 o'clock,  and they'll　 go \n\n  on\t\n",
    "ÀÉİ straße 数据处理 🙂 a\x00b\x0bc\x1cd\x85e",
    "before <|endoftext|> after!",
]


def generate_words(seed: int, n_words: int, language: str = "north") -> list[str]:
    """Generate synthetic words in one of the languages in :data:`SYLLABLES`."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    """Return the output of :func:`generate_words` as a space-separated string."""
    return " ".join(generate_words(seed, n_words, language))


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, a duplicate row, and duplicate and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(-1, 60_000)], first_id))
    duplicate_row = (first_id + 50, generate_text(-2, 30))
    duplicate_id_rows = [(first_id + 51, generate_text(seed, 30)) for seed in (-3, -4)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, generate_text(-5, 30)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition the DataFrame and add a column for each name in :data:`CONFLICTING_COLUMNS`."""
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with conflicting extra columns, padding short rows with nulls."""
    return with_conflicting_columns(make_table(spark, DOCUMENT_SCHEMA, rows))


def label_connected_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
