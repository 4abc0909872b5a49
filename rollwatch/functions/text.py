"""CSV record parsing and serialization, and numeric field parsing.

Spark's CSV reader applies one positional schema to every file it reads. Column order varies between
our files, so records are split into arrays and fields are looked up by header position.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    substring_index,
    to_csv,
    transform,
    when,
)

# Standard CSV: escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches a comma and the following field. Possessive quantifiers prevent a stack overflow on
# long text fields. An unterminated quote consumes the rest of the record.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+|[^,]*+)[^,]*+'
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"


def csv_fields(record: Column) -> Column:
    """Split a single-line CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substr(field, lit(2)), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    parsed_fields = transform(
        regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN)), unquote
    )
    return when(record.contains('"'), parsed_fields).otherwise(split(record, ","))


def csv_record(columns: Iterable[Column | str]) -> Column:
    """Serialize columns as one CSV record, writing nulls as empty fields."""
    return to_csv(struct(*columns), CSV_WRITE_OPTIONS)


def field_index(header: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in ``header``, or -1 if absent."""
    return (array_position(header, name) - 1).cast("int")


def field_indices(header: Column, names: Iterable[str]) -> Column:
    """Return an array with the ``field_index`` of each name."""
    return array(*[field_index(header, name) for name in names])


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point as a double; null for anything else."""
    return when(
        text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), finite_or_null(text.try_cast("double"))
    )


def plain_integer(text: Column) -> Column:
    """Parse an integer in plain decimal notation (``12`` or ``12.0``) as a bigint; null for anything else."""
    return when(
        text.rlike(r"\A[+-]?\d++(?:\.0*+)?\z"),
        substring_index(text, ".", 1).try_cast("bigint"),
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def cast_or_null(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``; null if empty, malformed, non-finite or, for integers, fractional or out of range."""
    if data_type == "string":
        return when(text != "", text)
    if data_type == "double":
        number = finite_or_null(text.try_cast(data_type))
    else:
        decimal_value = text.try_cast("decimal(38,18)")
        number = when(
            decimal_value.try_cast(data_type) == decimal_value,
            decimal_value.try_cast(data_type),
        )
    return when(text.rlike(rf"\A *{_DECIMAL_PATTERN}(?:[eE][+-]?\d++)? *\z"), number)
