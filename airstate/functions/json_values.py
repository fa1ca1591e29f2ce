"""Extract typed values from untrusted JSON. Invalid values become null instead of raising."""

import sys

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
)

# Patterns for numeric strings. Matching before casting rejects values that Spark would wrongly
# accept, such as "12f" or "NaN", and avoids the slow path for failed casts.
_NUMBER_PATTERN = r"\A[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\z"
_INTEGER_PATTERN = r"\A[-+]?\d+(\.0*)?\z"

# Maximum document size that Spark can parse.
MAX_DOCUMENT_BYTES = 128 << 20


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let ``parse`` accept duplicate object keys, which are valid JSON. The last value wins."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _end_sentinel(text: Column) -> Column:
    return F.octet_length(text).cast("string")


def parse(text: Column) -> Column:
    """Parse ``text`` into a variant document for ``is_complete_object`` and ``get_field``.

    Spark's parser stops after the first value and ignores trailing content. To detect such content,
    the text is wrapped in an array whose second and final element must be a sentinel.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), _end_sentinel(text), F.lit("]"))
    )


def is_complete_object(document: Column, text: Column) -> Column:
    """Return whether the source text of ``document`` is exactly one complete JSON object."""
    has_sentinel = F.try_variant_get(document, "$[1]", "string") == _end_sentinel(text)
    no_extra_elements = F.try_variant_get(document, "$[2]", "variant").isNull()
    return (has_sentinel & no_extra_elements & text.rlike(r"^\s*\{")).eqNullSafe(True)


def get_field(document: Column, path: str, target_type: str = "variant") -> Column:
    return F.try_variant_get(document, f"$[0].{path}", target_type)


def strict_integer(value: Column) -> Column:
    """Cast a variant to long if it is a plain JSON integer; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def cast_variant(value: Column, target_type: DataType) -> Column:
    """Cast a variant to ``target_type``.

    Quoted numbers and integers written like ``7.0`` are accepted. Unlike a plain cast, this does
    not coerce numbers to strings, or strings to booleans or arrays.
    """
    source_type = F.schema_of_variant(value)
    text = value.try_cast("string")
    number = F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    match target_type:
        case StringType():
            return F.when(source_type == "STRING", text)
        case BooleanType():
            return F.when(source_type == "BOOLEAN", value.try_cast(target_type))
        case LongType():
            return (
                F.when(source_type == "BIGINT", value.try_cast(target_type))
                .when(
                    text.rlike(_INTEGER_PATTERN),
                    F.substring_index(text, ".", 1).try_cast(target_type),
                )
                .when(number % 1 == 0, number.try_cast(target_type))
            )
        case DoubleType():
            finite_number = F.when(F.abs(number) <= sys.float_info.max, number)
            is_exact = source_type.startswith("DECIMAL") | (source_type == "BIGINT")
            return F.when(is_exact, value.try_cast(target_type)).otherwise(
                finite_number
            )
        case ArrayType():
            items = value.try_cast("array<variant>")
            return F.transform(
                items, lambda item: cast_variant(item, target_type.elementType)
            )
    raise TypeError(f"No conversion from JSON to {target_type.simpleString()}")
