"""Join operator findings back to their documents.

An operator reduces a corpus to a narrow table of findings: keys to keep or spans to remove. A small
table is broadcast to avoid shuffling the texts. A large one uses a shuffle join, where adaptive
query execution splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from reelkin.scaling.sizing import broadcast_if_small


def join_findings(
    df: DataFrame, findings: DataFrame, keys: Sequence[Column | str], how: str
) -> DataFrame:
    """Join wide rows to a materialised findings table, broadcasting it if it is small enough.

    Args:
        df: The documents, with any columns.
        findings: A table with the join keys, which must be unique if the join adds columns.
        keys: Join keys, as columns of ``df`` or expressions on them, named as in ``findings``.
        how: 'inner' or 'left' to add the findings' non-key columns; 'semi' or 'anti' to filter.
    """
    keys = [df[key] if isinstance(key, str) else key for key in keys]
    key_names = df.select(*keys).columns
    value_names = [] if how in ("semi", "anti") else findings.drop(*key_names).columns
    findings = broadcast_if_small(findings.select(*key_names, *value_names))
    conditions = [
        findings[name] == key for name, key in zip(key_names, keys, strict=True)
    ]
    return df.join(findings, conditions, how).select(
        df["*"], *(findings[name] for name in value_names)
    )
