"""Parse numeric inputs from JSON request bodies and form text fields.

Both parsers return one double per field, with null for a missing value and NaN for an unparseable one.
The raw text, which can be large, is dropped before any shuffle.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.choices import first_match
from pulseframe.functions.numeric import parse_decimal
from pulseframe.operators.reshape import ensure_min_partitions, with_computed_columns

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
NO_PARSER_LIMITS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"

# The strings, including quotes, that ``from_json`` returns for JSON numbers that overflow a double.
OVERFLOWED_NUMBERS = {'"Infinity"': math.inf, '"-Infinity"': -math.inf}

# The parser rejects longer keys, and this limit is not configurable.
MAX_KEY_LENGTH = 50_000
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_KEY_OR_STRING = (
    rf'("{_CHARACTER}{{200}}+){_CHARACTER}*+("\s*+:)|("(?:[^"\\]++|\\.)*+"?)'
)
_ESCAPED_BACKSLASH_OR_QUOTE = r'(\\\\)|(\\)(?:"|u0022)'

# Parsing a field generates about 600 bytes of code, so this many stay within the JVM's JIT method size limit.
FIELDS_PER_STEP = 6


def _sanitize_json(body: Column) -> Column:
    """Rewrite a JSON body to avoid parser edge cases, without changing its validity or numeric values.

    Very long keys are truncated. Quotes inside strings become backslashes, so no string can be mistaken for one of the
    ``OVERFLOWED_NUMBERS``.
    """
    truncated = F.regexp_replace(body, _LONG_KEY_OR_STRING, "$1$2$3")
    is_safe = (F.octet_length(body) <= MAX_KEY_LENGTH) & ~body.contains('"\\')
    return F.when(is_safe, body).otherwise(
        F.regexp_replace(truncated, _ESCAPED_BACKSLASH_OR_QUOTE, "$1$2$2")
    )


def _with_parsed_object(requests: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``content``: a struct of ``fields`` as strings if ``body`` is exactly one valid JSON object, otherwise null.

    ``from_json`` ignores everything after the first value. To detect trailing text, the body is wrapped in an array
    between two sentinels, derived from its hash so it can't forge them. They parse as the first and third elements
    only if the body is a single value. The parser also recovers from some errors, which it reports in ``broken``.
    """
    sentinel = F.xxhash64("body").cast("string")
    body = _sanitize_json(F.col("body"))
    wrapped_body = F.concat(
        F.lit('{"items":[{"seal":"'),
        sentinel,
        F.lit('"},'),
        body,
        F.lit(',{"seal":"'),
        sentinel,
        F.lit('"}]}'),
    )
    item_schema = ", ".join(f"{name}: string" for name in (*fields, "seal"))
    document = F.from_json(
        wrapped_body,
        f"items array<struct<{item_schema}>>, broken string",
        STRICT_JSON | NO_PARSER_LIMITS,
    )
    is_valid = F.expr(
        "document.broken IS NULL AND size(document.items) = 3 "
        "AND get(document.items, 0).seal = seal AND get(document.items, 2).seal = seal"
    )
    parsed_df = with_computed_columns(requests, document=document, seal=sentinel)
    return parsed_df.withColumn("content", F.when(is_valid, F.get("document.items", 1)))


def parse_bodies(
    requests: DataFrame, fields: Sequence[str], empty_is_missing: bool = True
) -> DataFrame:
    """Replace ``body`` with ``is_object`` and a numeric column for each of the top-level ``fields``.

    Values may be JSON numbers or strings. Empty strings become null if ``empty_is_missing``, otherwise NaN.
    """

    def parse_number(text: Column) -> Column:
        overflow_cases = [
            (text == literal, infinity)
            for literal, infinity in OVERFLOWED_NUMBERS.items()
        ]
        value = parse_decimal(
            text, unreadable=first_match(overflow_cases, otherwise=math.nan)
        )
        return F.when(text != "", value) if empty_is_missing else value

    raw_fields_df = _with_parsed_object(ensure_min_partitions(requests), fields).select(
        *(name for name in requests.columns if name != "body"),
        F.col("content").isNotNull().alias("is_object"),
        *(f"content.{name}" for name in fields),
    )
    return _convert_to_numbers(raw_fields_df, fields, parse_number)


def parse_form_fields(forms: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Convert ``fields`` from text to numbers. Whitespace-only values are treated as missing."""
    whitespace = F.lit(ASCII_WHITE_SPACE)
    return _convert_to_numbers(
        ensure_min_partitions(forms),
        fields,
        lambda text: F.when(F.btrim(text, whitespace) != "", parse_decimal(text)),
    )


def _convert_to_numbers(
    df: DataFrame, fields: Sequence[str], parse_number: Callable[[Column], Column]
) -> DataFrame:
    for start in range(0, len(fields), FIELDS_PER_STEP):
        df = with_computed_columns(
            df,
            **{
                name: parse_number(F.col(name))
                for name in fields[start : start + FIELDS_PER_STEP]
            },
        )
    return df
