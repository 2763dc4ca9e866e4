"""Money sums and rounding rules.

Money is summed as a decimal so that the total does not depend on row order
or partitioning, then rounded half away from zero; only amounts too large for
that are summed as doubles.  Ratios and run metrics
are rounded half to even on the double value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact for any real amount: prices carry at most 4 decimals and quantities are
# whole units.  Amounts from FAR on, which a sum of this type may not hold, are
# summed apart as doubles.
MONEY = "decimal(38,6)"
FAR = 1e20


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c) -> Column:
    """Aggregate: the sum of a money column in two parts, see ``round_money``.

    Null and not-a-number add nothing.
    """
    amount = _col(c).cast("double")
    near = F.abs(amount) < FAR
    return F.struct(F.sum(F.when(near, amount).cast(MONEY)).alias("exact"), F.sum(F.when(~near & ~F.isnan(amount), amount)).alias("far"))


def merged_money(c) -> Column:
    """Aggregate: the sum of sums that ``money_sum`` returned."""
    return F.struct(F.sum(_col(c)["exact"]).cast(MONEY).alias("exact"), F.sum(_col(c)["far"]).alias("far"))


def round_money(c, places: int = 2) -> Column:
    """A sum from ``money_sum`` as a double, rounded half away from zero.

    The sum of nothing is 0.0.
    """
    exact = F.coalesce(F.round(_col(c)["exact"], places).cast("double"), F.lit(0.0))
    return F.when(_col(c)["far"].isNull(), exact).otherwise(exact + _col(c)["far"])


def round_half_even(c, places: int) -> Column:
    """Round a double half to even at the given number of places."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
