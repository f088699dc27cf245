"""Helpers for parsing and serializing JSON columns."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = uuid.uuid4().hex
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Captures the text since the previous match, then the next number with a fraction or an exponent.
_NEXT_DECIMAL_PATTERN = (
    rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def from_strict_json(text: Column, schema: StructType | ArrayType) -> Column:
    """Parse a string containing exactly one standard JSON value; return null otherwise.

    ``schema`` must be an array of strings or a struct whose first field is a string. ``from_json`` ignores
    trailing content, so the input is wrapped in an array where a random sentinel must be the only other element.
    """
    first_field = schema.names[0] if isinstance(schema, StructType) else 0
    sentinel = (
        f'{{"{first_field}":"{_SENTINEL}"}}' if first_field else f'["{_SENTINEL}"]'
    )
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
        ArrayType(schema),
        _STANDARD_JSON,
    )

    def has_sentinel(pair: Column) -> Column:
        second = F.get(pair, 1)
        return (second[first_field] if first_field else F.get(second, 0)) == _SENTINEL

    return F.get(F.filter(F.array(parsed), has_sentinel), 0)[0]


def quote_decimals(text: Column) -> Column:
    """Quote the decimal literals in a JSON string so that parsing preserves their exact digits."""
    may_have_decimals = text.rlike(r"[:,\[]\s*+-?\d++[.eE][\d.eE+-]*+\s*+[,\]}]")
    return F.when(
        may_have_decimals, F.regexp_replace(text, _NEXT_DECIMAL_PATTERN, '$1"$2"')
    ).otherwise(text)


def mask_json_values(text: Column) -> Column:
    """Mask the values in valid JSON, preserving keys and types: strings become empty, numbers keep one digit."""
    token_pattern = (
        rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")|-?(\d)[\d.eE+-]*+'
    )
    return F.regexp_replace(text, token_pattern, "$1$2$3$4")


def to_json_line(value: Column) -> Column:
    """Serialize a value to a single line of JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def get_array_columns(schema: StructType) -> list[str]:
    """Return the names of the array columns in ``schema``."""
    return [field.name for field in schema if isinstance(field.dataType, ArrayType)]


def arrays_to_json(df: DataFrame) -> DataFrame:
    """Serialize every array column to a compact JSON string; null arrays stay null."""
    return df.withColumns(
        {name: F.to_json(name) for name in get_array_columns(df.schema)}
    )


def arrays_from_json(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON string columns that ``schema`` declares as arrays."""
    return df.withColumns(
        {
            name: F.from_json(name, schema[name].dataType)
            for name in get_array_columns(schema)
        }
    )
