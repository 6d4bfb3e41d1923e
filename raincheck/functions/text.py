"""Text normalization for matching inconsistently formatted profile text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: str) -> Column:
    """Check whether the text is empty or contains only spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\r\n")) == ""


def normalize_unicode(text: Column | str, form: str) -> Column:
    """Apply a Unicode normalization form such as ``NFC``. Uses a pandas UDF because Spark has no built-in for this."""

    @F.pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize(form)

    return normalize(text)


def normal_form(text: Column | str) -> Column:
    """Normalize case, whitespace and Unicode form, preserving accents and punctuation."""
    return F.trim(
        F.regexp_replace(F.lower(normalize_unicode(text, "NFC")), r"[ \t\r\n]+", " ")
    )


def normalize_words(text: Column | str) -> Column:
    """Lowercase the text and strip accents, punctuation and markup, leaving words separated by single spaces."""
    unaccented = F.regexp_replace(
        F.lower(normalize_unicode(text, "NFKD")), r"\p{InCombiningDiacriticalMarks}", ""
    )
    return F.trim(
        F.regexp_replace(unaccented, r"(?:</?[a-z]{1,6}>|[^\p{L}\p{M}\p{N}])++", " ")
    )
