"""Splitting whole-file text held in a column into lines and CSV records.

Legacy files are stored one object per row, so a file's text is a single
string value. These expressions cut it up inside that row with Java regular
expressions and array functions: no shuffle, no Python, and nothing is
ordered across rows. Position comes from ``posexplode`` over the array.

The CSV dialect is the common one: comma separator (or another), double-quote quoting,
doubled quotes inside quotes, LF or CRLF line ends, line breaks allowed
inside quoted fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_text(separator: str = ",") -> str:
    """Pattern of one field.

    A field is a quoted section (which may span lines, with doubled quotes
    inside) plus any text up to the next separator, or plain text. A quote only
    opens a quoted section at the start of a field, as in common CSV readers.
    Possessive quantifiers keep matching linear.
    """
    plain = rf"[^{in_class(separator)}\n]*+"
    return rf'(?:"(?:[^"]++|"")*+"{plain}|{plain})'


def in_class(separator: str) -> str:
    """A one-letter separator as it stands in a character class."""
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(f"not a field separator: {separator!r}")
    return f"\\x{{{ord(separator):x}}}"


# A quoted field: the text inside the quotes, and what follows them. The
# possessive form needs no stack, however long the text is.
QUOTED = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def text_lines(body: Column) -> Column:
    """Lines of a text: split on LF, a CR before the LF removed.

    A final line end adds no empty line and an empty text has no lines;
    empty lines inside the text are kept.
    """
    trimmed = F.regexp_replace(body, r"\r?\n\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\r?\n", -1))


def csv_records(body: Column, separator: str = ",") -> Column:
    """The non-empty CSV records of a text, header first, as raw record text."""
    one = field_text(separator)
    record = rf"({one}(?:[{in_class(separator)}]{one})*+)\n"
    terminated = F.when(body.endswith("\n"), body).otherwise(F.concat(body, F.lit("\n")))
    records = F.regexp_extract_all(terminated, F.lit(record), 1)
    stripped = F.transform(records, lambda r: F.regexp_replace(r, r"\r\z", ""))
    return F.filter(stripped, lambda r: r != "")


def csv_fields(record: Column) -> Column:
    """The fields of one comma-separated record as an array of unquoted text."""
    return separated_fields(record, ",")


def separated_fields(record: Column, separator: str) -> Column:
    """The fields of one record as an array of unquoted text.

    A separator is put before the record, so that an empty first field is found
    like any other.
    """
    mark = in_class(separator)
    one = rf'[{mark}]("(?:[^"]++|"")*+"[^{mark}]*+|[^{mark}]*+)'
    raw = F.regexp_extract_all(F.concat(F.lit(separator), record), F.lit(one), 1)
    return F.transform(raw, unquote)


def unquote(f: Column) -> Column:
    """Field text without its quotes; an empty unquoted field is null.

    A quoted field loses its enclosing quotes and doubled quotes become one;
    text after the closing quote is kept, as common CSV readers do.
    """
    inner = F.concat(F.regexp_replace(F.regexp_extract(f, QUOTED, 1), '""', '"'), F.regexp_extract(f, QUOTED, 2))
    return F.when(f == "", F.lit(None).cast("string")).when(f.rlike(QUOTED), inner).otherwise(f)


def field_by_name(header: Column, fields: Column, name: str) -> Column:
    """The field under header ``name`` (null if the header lacks it or the record is short)."""
    return F.get(fields, F.array_position(header, F.lit(name)).cast("int") - 1)
