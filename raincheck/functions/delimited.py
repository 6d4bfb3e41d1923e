"""Expressions for parsing tab-separated fields with CSV quoting.

Spark's CSV reader silently closes unterminated quotes and pads or truncates rows. Ingestion must report the specific
error and distinguish unquoted from quoted empty fields, so lines are split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'((?:[^\t"]++|"[^"]*+")*+)\t'
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'


def has_unclosed_quote(line: str) -> Column:
    """Check whether the line has an unclosed quote. Escaped quotes come in pairs, so an odd count means it does."""
    return F.expr(
        f"""(octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1"""
    )


def split_fields(line: str) -> Column:
    """Split a line into fields, preserving quotes. Most lines have no quotes and use a plain split as a fast path."""
    return F.expr(
        f"""if(contains({line}, '"'), regexp_extract_all({line} || '\t', r'{_FIELD_PATTERN}'), split({line}, '\t', -1))"""
    )


def unquote(field: str) -> Column:
    """Remove CSV quoting from a field. An unquoted empty field becomes null."""
    return F.expr(
        f"""CASE WHEN contains({field}, '"') THEN replace(regexp_replace({field}, r'{_QUOTED_PATTERN}', '$1'), '""', '"')
                 WHEN {field} != '' THEN {field} END"""
    )
