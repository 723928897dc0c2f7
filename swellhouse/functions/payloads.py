"""Strict JSON parsing.

On its own, `from_json` ignores text after the first value and coerces between a top-level object
and an array. Wrapping the input in an outer object turns both into errors without a second parse.
The wrapper's keys include the input's MD5 digest, which the input cannot feasibly contain, so
injected JSON cannot close or reopen the wrapper.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    md5,
    schema_of_variant,
    size,
    transform,
)

from swellhouse.functions.columns import Expression, as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json(text: Expression, schema: str) -> Column:
    """Parse `text` as exactly one JSON value of the DDL type `schema`, returning null if it is invalid."""
    return get(_parse_single_value(text, schema), 0)


def is_json(text: Expression) -> Column:
    """Check whether `text` is exactly one complete JSON value of any type."""
    return _parse_single_value(text, "STRING").isNotNull()


def is_not_text(member: Expression) -> Column:
    """Check whether a VARIANT field is non-null and not a JSON string.

    A field declared as STRING would accept numbers and objects as their raw JSON text. A JSON null
    is a distinct value in a variant, and becomes a SQL null only when cast.
    """
    return coalesce(
        ~schema_of_variant(as_column(member)).isin("STRING", "VOID"), lit(False)
    )


def _parse_single_value(text: Expression, schema: str) -> Column:
    """Return the parsed value in a one-element array, or null unless `text` is exactly one valid value."""
    text = as_column(text)
    # Bind the digest through a one-element array so that it is computed only once.
    return transform(
        array(md5(text)), lambda digest: _extract_wrapped_value(text, digest, schema)
    )[0]


def _extract_wrapped_value(text: Column, digest: Column, schema: str) -> Column:
    wrapped = concat(
        lit('{"parts":{"'),
        digest,
        lit('":['),
        text,
        lit('],"end '),
        digest,
        lit('":[]}}'),
    )
    parsed = from_json(
        wrapped,
        f"parts MAP<STRING, ARRAY<{schema}>>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )
    expected_keys = array(digest, concat(lit("end "), digest))
    valid = F.filter(
        array(parsed),
        lambda x: x["corrupt"].isNull() & (map_keys(x["parts"]) == expected_keys),
    )
    return get(
        F.filter(map_values(get(valid, 0)["parts"]), lambda items: size(items) == 1), 0
    )
