"""Outcome, fee and rate expressions of a recharge order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargepulse.schemas import MONEY

SUCCESS_CODE = "0000"
# A decimal number as senders write it, quoted or bare: optional sign,
# digits with an optional fraction, and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def success_flag(result_code: Column) -> Column:
    """1 when the result code is exactly ``0000``, else 0 (``'0000 '`` fails)."""
    return F.when(result_code == F.lit(SUCCESS_CODE), F.lit(1)).otherwise(F.lit(0))


def fee_amount(charge_fee: Column) -> Column:
    """The fee text as ``decimal(18,2)``, rounded half away from zero; null if not a number."""
    return F.when(charge_fee.rlike(DECIMAL_TEXT), charge_fee.try_cast(MONEY))


def recognised_fee(result_code: Column, charge_fee: Column) -> Column:
    """The fee of a successful order; 0 for a failed one, whose fee is never read."""
    return F.when(result_code == F.lit(SUCCESS_CODE), fee_amount(charge_fee)).otherwise(
        F.lit(0).cast(MONEY)
    )


def failure_count(orders: Column, successes: Column) -> Column:
    """Failed orders: all orders minus the successful ones."""
    return orders - successes


def success_rate(successes: Column, orders: Column) -> Column:
    """Successes over orders as a ratio between 0 and 1."""
    return F.try_divide(successes.cast("double"), orders.cast("double"))


def success_rate_truncated(successes: Column, orders: Column) -> Column:
    """The integer part of successes over orders: 1 if all succeeded, else 0."""
    return F.floor(F.try_divide(successes.cast("double"), orders.cast("double"))).cast("int")
