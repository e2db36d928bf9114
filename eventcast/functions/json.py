"""Values of landed JSON text, each read on its own, so that a misshapen one costs only itself."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: str) -> Column:
    """Column ``text`` parsed as JSON; NULL unless it is a whole, valid object."""
    return F.when(F.ltrim(F.col(text)).startswith("{"), F.try_parse_json(text))


def items(value: Column, path: str) -> Column:
    """The elements of the array at ``path``; NULL if there is none."""
    return F.try_variant_get(value, path, "array<variant>")


def string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "string")


def whole(value: Column, path: str, kind: str) -> Column:
    """The whole number at ``path`` (also as text or written like ``60.0``) as an int or long."""
    number = string(value, path).try_cast("decimal(38,9)")
    return F.when(number == F.floor(number), number.try_cast(kind))
