"""Parsing of monetary amounts from free text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.text import strip

# The prefix that billing exports use for amounts in Brazilian reais.
CURRENCY_PREFIX = "R$ "

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_BRAZILIAN_AMOUNT = r"\A(?:R\$\p{IsWhite_Space}*)?(-?(?:[0-9]{1,15}|[0-9]{1,3}(?:\.[0-9]{3}){1,4}),[0-9]{1,2})\z"


def parse_amount(text: Column) -> Column:
    """Parse ``123.45``, ``123,45`` or ``R$ 123,45`` as a finite double; anything else is null.

    A comma is always a decimal separator, so amounts with thousands separators return null; use
    :func:`parse_brazilian_amount` for those. The regex rejects values that a plain cast would
    accept, such as ``nan``, ``1.0f`` and hexadecimal.
    """
    normalised = F.translate(F.replace(text, F.lit(CURRENCY_PREFIX)), ",", ".")
    amount = F.regexp_extract(strip(normalised), _DECIMAL_NUMBER, 0).try_cast("double")
    return F.when(F.abs(amount) < math.inf, amount)


def parse_brazilian_amount(text: Column) -> Column:
    """Parse ``R$ 1.234,50`` or ``R$123,45``, with ``.`` for thousands and ``,`` for decimals."""
    number_text = F.regexp_extract(strip(text), _BRAZILIAN_AMOUNT, 1)
    return F.translate(number_text, ",.", ".").try_cast("double")
