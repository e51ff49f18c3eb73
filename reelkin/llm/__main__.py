"""Command-line entry point for corpus queries."""

from reelkin import cli
from reelkin.llm import queries

if __name__ == "__main__":
    cli.main(
        kinds=[("query", "run a corpus query on a folder of Parquet tables", [queries])]
    )
