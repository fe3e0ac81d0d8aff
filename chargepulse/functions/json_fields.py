"""Decoding of one log message: a JSON object carrying a few named fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOTICE_SERVICE = "rechargenotifyreq"


def json_struct(text: Column, fields: Sequence[tuple[str, str]]) -> Column:
    """``text`` decoded as a JSON object of string ``fields``.

    All fields are declared as strings, so ``"50"`` and ``50`` decode alike.
    Field names match exactly, letter case included.  The text is read as the
    only element of an array: whatever follows the object, a second object
    included, then makes it malformed, and the result is null.  A bracket after the
    object would end the array early; with another element added, there must then be two.
    Text that is not valid UTF-8 gives null as well.
    """
    schema = T.StructType([T.StructField(wire, T.StringType(), True) for wire, _ in fields])
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), options)
    whole = ~F.contains(text, F.lit("]")) | (F.json_array_length(F.concat(F.lit("["), text, F.lit(",{}]"))) == 2)
    only = F.transform(F.array(elements), lambda e: F.when((F.size(e) == 1) & text.rlike(r"^\s*\{") & whole, e[0]))
    return F.when(F.is_valid_utf8(text), only[0])


def _literal(text: Column, value: Column, wire: str) -> Column:
    """``value`` as the sender wrote it.

    The JSON reader prints a bare number with a fraction or exponent again
    through a double (``50.00`` becomes ``50.0``).  The number is then taken from
    the text, provided that it is the same one.
    """
    written = F.regexp_extract(text, rf'"{wire}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = written.try_cast("double") == value.try_cast("double")
    return F.when(value.rlike(r"^-?[0-9][0-9]*[.E]") & same, written).otherwise(value)


def decoded_fields(text: Column, decoded: Column, fields: Sequence[tuple[str, str]]) -> list[Column]:
    """``[parsed, <one column per field>]`` from the struct made by :func:`json_struct`.

    ``parsed`` is true only for valid UTF-8 text holding a JSON object; then
    each field is its JSON value as text, or null when absent or JSON null.
    For anything else ``parsed`` is false and every field is null.
    """
    values = [_literal(text, decoded.getField(wire), wire).alias(name) for wire, name in fields]
    return [decoded.isNotNull().alias("parsed"), *values]


def is_notice_service(service_name: Column) -> Column:
    """True for a completion notice: ``reChargeNotifyReq`` in any letter case.

    No trimming: a leading blank makes it another service.
    """
    return F.lower(service_name) == F.lit(NOTICE_SERVICE)
