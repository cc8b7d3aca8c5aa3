"""Money arithmetic on exact decimals.

Amounts stay ``decimal`` end to end; Spark's ``round`` on decimals rounds
half away from zero (half-up on magnitudes), which is the rounding the
reports print.  Rounding happens once, after summing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def nz(col: Column | str) -> Column:
    """NULL read as zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def half_up(col: Column, places: int = 2) -> Column:
    return F.round(col, places)


def to_ledger(amount: Column, rate: Column) -> Column:
    """Ledger-currency amount: document amount times its rate, to the cent.

    Ledger-currency documents carry no rate and convert at 1.
    """
    return F.round(amount * F.coalesce(rate, F.lit(1)), 2)


def net(dr: Column | str, cr: Column | str) -> Column:
    """Debit minus credit with blanks read as zero."""
    return nz(dr) - nz(cr)


def sum_or_zero(col: Column) -> Column:
    """A total that is 0, not NULL, for a group whose values are all blank."""
    return F.coalesce(F.sum(col), F.lit(0))
