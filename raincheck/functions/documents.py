"""Expressions for parsing and canonicalizing JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"(-?)(0|[1-9]\d*+)(?:\.(\d++))?+(?:[eE]([+-]?\d++))?+"


def parse_strict_json(json_col: str, schema: str) -> Column:
    """Parse exactly one complete JSON value of the schema's type, returning null for any other input.

    ``from_json`` alone ignores trailing text and wraps a single object in an array. Parsing the input inside an
    envelope detects both cases in one pass. A field with a type mismatch becomes null without affecting the others.
    """
    envelope = F.concat(F.lit('{"values":['), json_col, F.lit(',null],"closed":true}'))
    parsed = F.from_json(
        envelope,
        f"values array<{schema}>, closed boolean, damaged string",
        _STRICT_JSON_OPTIONS,
    )
    # Only input with an array ending in null can be mistaken for the end of the envelope.
    is_enclosed = (
        ~F.contains(json_col, F.lit("null"))
        | ~F.rlike(json_col, F.lit(r"null\s*\]"))
        | _has_no_unmatched_closing_bracket(F.col(json_col))
    )

    def extract_single_value(record: Column) -> Column:
        is_well_formed = (
            record["damaged"].isNull() | F.try_parse_json(envelope).isNotNull()
        )
        is_single_value = (F.size(record["values"]) == 2) & F.get(
            record["values"], 1
        ).isNull()
        return F.when(
            record["closed"].isNotNull()
            & is_single_value
            & is_well_formed
            & is_enclosed,
            record["values"][0],
        )

    return F.transform(F.array(parsed), extract_single_value)[0]


def _has_no_unmatched_closing_bracket(json_col: Column) -> Column:
    """Check that every closing bracket is matched. The MD5 is a safe sentinel key: input cannot contain its own hash."""
    keys = F.json_object_keys(
        F.concat(
            F.lit('{"a":['), json_col, F.lit('],"'), F.md5(json_col), F.lit('":0}')
        )
    )
    return keys == F.array(F.lit("a"), F.md5(json_col))


def _canonicalize_number(piece: Column) -> Column:
    """Encode a number as significant digits and an exponent, e.g. ``[0,"15e-9"]``. Other tokens are unchanged."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(piece, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.rtrim(F.concat(integer_part, fraction), F.lit("0"))
    power = F.when(exponent == "", "0").otherwise(exponent).try_cast(
        "decimal(36,0)"
    ) + F.length(integer_part)
    canonical = F.concat(
        sign,
        F.ltrim(digits, F.lit("0")),
        F.lit("e"),
        (power - F.length(digits)).cast("string"),
    )
    wrapped = F.concat(
        F.lit('[0,"'), F.when(digits == "", "0").otherwise(canonical), F.lit('"]')
    )
    return F.when(piece.rlike(r"\A-?\d"), wrapped).otherwise(piece)


def canonicalize_json(json_col: str) -> Column:
    """Normalize the key order, whitespace, escapes and number format of a JSON string. Invalid JSON returns null.

    Parsing to a variant would round high-precision numbers, so all numbers are encoded as strings first. The only
    remaining numbers are the tags that distinguish these encoded values from real strings.
    """
    tokens = F.regexp_extract_all(
        json_col,
        F.lit(rf'(?s)(?:{_STRING_PATTERN}|[^"\d-]++)++|{_NUMBER_PATTERN}|.+'),
        0,
    )
    encoded = F.array_join(F.transform(tokens, _canonicalize_number), "", "?")
    canonical = F.to_json(
        F.try_parse_json(F.concat(F.lit('{"a":'), encoded, F.lit(',"b":1}')))
    )
    return F.get(
        F.regexp_extract_all(canonical, F.lit(r'(?s)\A\{"a":(.*),"b":1\}\z')), 0
    )


def extract_json_text(json_col: str, path: str) -> Column:
    """Extract the unescaped string at a JSON path such as ``$[0].name``, or null if the path does not exist."""
    return F.try_variant_get(F.try_parse_json(json_col), path, "string")
