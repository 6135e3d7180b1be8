"""Numeric expressions: finiteness checks, the logistic function and integer parsing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, regexp_substr, when


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite; null for null input. NaN gives false, as Spark orders it above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1 / (1 + exp(-log_odds))


def parse_integer_param(text: Column) -> Column:
    """Parse the integer part of a logged parameter such as ``150`` or ``150.0``; null for any other format."""
    return regexp_substr(text, lit(r"\A[0-9]{1,9}(?=(?:\.[0-9]+)?\z)")).cast("int")
