"""Infer the column layout of a CSV export from its header."""

import csv
import re
from dataclasses import dataclass

from pyspark.sql import Column

from beatledger.schema import EXPORT_FIELDS, EXPORT_TITLES

STANDARD_HEADER = ",".join(EXPORT_TITLES.values())

# Fields are matched case-insensitively by standard header title or by field name.
HEADER_ALIASES = {
    alias.lower(): name
    for name, title in EXPORT_TITLES.items()
    for alias in (name, title)
}


def _quote_csv_field(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'


@dataclass(frozen=True)
class Layout:
    """CSV header titles and the field names they map to (None for unrecognised titles)."""

    titles: tuple[str, ...]
    names: tuple[str | None, ...]

    @classmethod
    def of(cls, header: str) -> "Layout":
        """Parse a header line into a layout.

        If the header has the standard column count and all recognised titles are in their
        standard positions, unrecognised titles are treated as renamed standard fields.
        """
        titles = tuple(next(csv.reader([header])))
        names = tuple(HEADER_ALIASES.get(title.lower()) for title in titles)
        positions_match = all(
            name in (None, expected) for name, expected in zip(names, EXPORT_FIELDS)
        )
        is_standard = positions_match and len(names) == len(EXPORT_FIELDS)
        return cls(titles, EXPORT_FIELDS if is_standard else names)

    def is_header(self, line: Column) -> Column:
        """Check whether the whole line matches this header, allowing quoted titles and a BOM."""
        patterns = [
            f"(?:{re.escape(title)}|{re.escape(_quote_csv_field(title))})"
            for title in self.titles
        ]
        # Check the suffix first to skip the regex for nearly all records.
        suffix_matches = line.endswith(self.titles[-1]) | line.endswith(
            _quote_csv_field(self.titles[-1])
        )
        return suffix_matches & line.rlike(rf"\A\ufeff?{','.join(patterns)}\z")


STANDARD_LAYOUT = Layout.of(STANDARD_HEADER)
