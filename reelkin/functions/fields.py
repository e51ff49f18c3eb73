"""Expressions for parsing and validating delimited archive lines."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace, split, substring_index

# Patterns for an id and a decimal number, each with an optional sign and surrounding spaces.
ID = r" *[+-]?[0-9]{1,18} *"
NUMBER = r" *[+-]?[0-9]{1,18}(?:\.[0-9]+)? *"


@dataclass(frozen=True)
class DelimitedLine:
    """A line of fields delimited by every occurrence of the separator, from left to right.

    Trailing empty fields are ignored, quotes have no special meaning, and a null line has no
    fields. Each check is one regex match on the whole line, which is far cheaper than splitting it.
    """

    text: Column
    separator: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^0-9+\-. ]+", self.separator):
            raise ValueError(
                f"{self.separator!r} cannot separate fields that hold numbers"
            )

    @property
    def _gap(self) -> str:
        return f"(?:{re.escape(self.separator)})"

    def _matches(self, pattern: str) -> Column:
        return coalesce(self.text, lit("")).rlike(rf"(?s)\A{pattern}")

    def _skipping(self, n_fields: int) -> str:
        return rf"(?>.*?(?:{self._gap}|\z)){{{n_fields}}}"

    def has_fields(self, count: int) -> Column:
        """Check whether the line has at least ``count`` fields."""
        return self._matches(f"{self._skipping(count - 1)}{self._gap}*+.")

    def starts_with(self, *patterns: str) -> Column:
        """Check whether the leading fields match the patterns, e.g. :data:`ID`, :data:`NUMBER`."""
        return self._matches(rf"{self._gap.join(patterns)}(?:{self._gap}|\z)")

    def continues_with(self, pattern: str, after: int) -> Column:
        """Check whether every field beyond the first ``after`` fields matches the pattern."""
        field_pattern = rf"(?>{pattern}(?:{self._gap}|\z))"
        return self._matches(
            rf"{self._skipping(after)}{field_pattern}*+{self._gap}*+\z"
        )

    def leading_value(self, position: int) -> Column:
        """Return the field at 1-based ``position``. It and all earlier fields must be numeric."""
        prefix = substring_index(self.text, self.separator, position)
        return substring_index(prefix, self.separator, -1)

    def pieces(self) -> Column:
        """Split the line into fields, including trailing empty ones."""
        return split(self.text, self._gap)


def quote_field(text: Column) -> Column:
    """Wrap the text in double quotes, escaping embedded double quotes with a backslash."""
    return concat(lit('"'), replace(text, lit('"'), lit('\\"')), lit('"'))
