"""Splitting CSV documents held in strings into header and records.

:func:`csv_lines` and :func:`csv_fields` are column expressions for tables of
documents; :func:`split_csv_records` splits one document at hand by the same rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that ends at a comma or line end; a carriage return ends a line only before a line feed.
_PLAIN = r"(?:[^,\r\n]|\r(?!\n))*+"
# One field: quoted if it starts with a quote (doubled quotes inside), otherwise plain, quotes included.
_FIELD = re.compile(rf'(?:"((?:[^"]|"")*+)"|(?!"))({_PLAIN})')


def split_csv_records(body: str) -> tuple[list[str | None], list[dict]]:
    """Split CSV text into its header and records.

    Records end at CRLF or LF outside quotes; the last line end is optional.
    Each record is a dict with ``line`` (0 is the header), ``fields`` and
    ``problem``: NULL for a readable record, 'unclosed_quote' for a tail left
    inside an open quote, together with what precedes it in its line.  Blank
    lines are skipped.  Empty fields, quoted or not, are None.
    """
    header: list[str | None] = []
    records: list[dict] = []
    pos, line = 0, 0
    while pos < len(body):
        start, fields = pos, []
        while True:
            field = _FIELD.match(body, pos)
            if field is None:
                records.append({"line": line, "fields": None, "problem": "unclosed_quote", "text": body[start:]})
                return header, records
            quoted, plain = field.groups()
            fields.append(((quoted or "").replace('""', '"') + plain) or None)
            pos = field.end()
            if not body.startswith(",", pos):
                break
            pos += 1
        if pos > start:
            if line == 0:
                header = fields
            else:
                records.append({"line": line, "fields": fields, "problem": None, "text": None})
            line += 1
        pos += 2 if body.startswith("\r\n", pos) else 1
    return header, records


# The same rules for Spark's expressions; no repetition ever steps back, so values may have any length.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_ANY_FIELD = rf'(?:"{_INSIDE}"|(?!"))[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_LINE = rf"{_ANY_FIELD}(?:,{_ANY_FIELD})*+(?:\r?\n|\z)"


def csv_lines(body: Column) -> Column:
    """The records of a CSV text, header included, each with its line end; blank lines are left out.

    A tail left inside an open quote is the last record, with what precedes it in its line.
    """
    lines = F.regexp_extract_all(body, F.lit(rf"\G(?:{_LINE}|[\s\S]++)"), F.lit(0))
    return F.filter(lines, lambda line: ~line.isin("", "\n", "\r\n"))


def csv_fields(line: Column) -> Column:
    """The values of one record of :func:`csv_lines`, empty ones as NULL; NULL if a quote is left open."""

    def value(field: Column) -> Column:
        inside = F.replace(F.regexp_extract(field, rf'\A"({_INSIDE})"', 1), F.lit('""'), F.lit('"'))
        after = F.regexp_extract(field, rf'\A"{_INSIDE}"([\s\S]*+)', 1)
        plain = F.when(field.startswith('"'), F.concat(inside, after)).otherwise(field)
        return F.nullif(plain, F.lit(""))

    closed = ~line.contains('"') | line.rlike(rf"\A{_LINE}")
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_ANY_FIELD})"), F.lit(1))
    return F.when(closed, F.transform(fields, value))
