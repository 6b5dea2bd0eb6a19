"""Strict parsing of a single CSV line. Spark's CSV reader repairs malformed quoting instead of reporting it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from runledger.functions.numbers import finite_or_null
from runledger.functions.text import fullmatch

# An RFC 4180 field is either quoted, with inner quotes doubled, or unquoted, with no quotes or commas.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r'[^",]*+'
_ANY_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_CONTENT_AND_COMMA = f'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?,'
_INTEGER = "-?[0-9]++"
_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"


def split_fields(line: Column, schema: StructType) -> Column:
    """Split a line into fields without their enclosing quotes, or return null if it does not match `schema`."""
    is_well_formed = fullmatch(
        line, ",".join(_field_pattern(field.dataType) for field in schema)
    )
    contents = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CONTENT_AND_COMMA)
    )
    return F.when(
        is_well_formed,
        F.when(line.contains('"'), contents).otherwise(F.split(line, ",")),
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field from `split_fields` as `data_type`, or return null if it is empty or cannot be cast."""
    if isinstance(data_type, StringType):
        return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))
    return F.when(field != "", field.try_cast(data_type.simpleString()))


def has_overflow(field: Column, parsed_value: Column) -> Column:
    """Return whether a well-formed numeric `field` overflowed when converted to `parsed_value`."""
    return (field != "") & finite_or_null(parsed_value.cast("double")).isNull()


def _field_pattern(data_type: DataType) -> str:
    match data_type:
        case StringType():
            return _ANY_FIELD
        case IntegralType():
            return f'(?:{_INTEGER}|"{_INTEGER}"|""|)'
        case DoubleType():
            return f'(?:{_DECIMAL}|"{_DECIMAL}"|""|)'
    raise TypeError(
        f"A CSV field must be a string, an integer or a double, not {data_type}"
    )
