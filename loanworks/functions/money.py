"""Money totals that do not depend on summation order.

Double sums change with the order rows arrive in, and so with partitioning.
Amounts are summed as decimals instead and rounded to cents at the end. An
amount that is not a number, infinite or too large fails the job, because a
total without it would be wrong.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(30,6)"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def money_sum(amount: Column | str, empty_as_zero: bool = True) -> Column:
    """Sum of ``amount`` rounded to 2 decimals, as a double."""
    total = F.round(F.sum(money_exact(amount)), 2).cast("double")
    return F.coalesce(total, F.lit(0.0)) if empty_as_zero else total


def money_exact(amount: Column | str) -> Column:
    """An amount in the exact type used for partial sums."""
    amount = _c(amount)
    exact = amount.try_cast(_EXACT)
    problem = F.concat(F.lit("cannot total the amount "), amount.cast("string"))
    return F.when(exact.isNull() & amount.isNotNull(), F.raise_error(problem).cast(_EXACT)).otherwise(exact)


def money_round(exact_total: Column | str) -> Column:
    """Rounds an exact partial-sum total to cents, as a double."""
    return F.coalesce(F.round(_c(exact_total), 2).cast("double"), F.lit(0.0))
