"""Money arithmetic in exact cents.

Amounts arrive as doubles. Sums and differences are taken in DECIMAL(38,2) after
rounding each value to cents, so results do not depend on summation order and an
off-by-one-cent balance stays exactly one cent. Non-finite doubles have no cents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.parse import finite

MONEY = "decimal(38,2)"


def cents(col) -> Column:
    """A double rounded to cents as DECIMAL(38,2); NULL when NULL, NaN or infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(finite(c), c.try_cast(MONEY))


def cents_sum(col) -> Column:
    """Exact sum of the finite values of a double column, in cents."""
    return F.sum(cents(col))


def to_money(col) -> Column:
    """A cents value returned as double."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")
