"""Steps, days and file names.

One step is one hour: day D holds steps (D-1)*24+1 to D*24, so step 721 is day 31,
hour 0. Day files are named mm_SSSSS_dayDD.csv (source number, day of month).
The day uses integer division truncating toward zero, as SQL's div does; the hour
of day is the non-negative remainder.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schema import STEPS_PER_DAY


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _div(x: Column, n: int) -> Column:
    """Integer division truncating toward zero, exact for 32-bit inputs."""
    x = x.cast("bigint")
    return ((x - x % F.lit(n)) / F.lit(n)).cast("int")


def day_of_step(col) -> Column:
    """(step - 1) div 24 + 1; NULL for NULL."""
    return _div(_c(col).cast("bigint") - F.lit(1), STEPS_PER_DAY) + F.lit(1)


def hour_of_step(col) -> Column:
    """Hour of day 0-23: (step - 1) modulo 24, never negative; NULL for NULL."""
    return F.pmod(_c(col).cast("bigint") - F.lit(1), F.lit(STEPS_PER_DAY)).cast("int")


def file_day(col="file_name") -> Column:
    """The two digits after 'day' in a day-file name, as int; NULL when absent."""
    return F.regexp_extract(_c(col), r"day([0-9]{2})", 1).try_cast("int")


def file_source(col="file_name") -> Column:
    """The five digits after 'mm_' in a day-file name, as bigint; NULL when absent."""
    return F.regexp_extract(_c(col), r"mm_([0-9]{5})", 1).try_cast("bigint")
