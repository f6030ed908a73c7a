"""The transaction key: MD5 over the step, origin account and amount as text.

The key hashes the values in the text form the JVM gives a typed value: integers as
plain digits and doubles in Java's form, plain with a fraction digit for
0.001 <= |x| < 1e7 and in exponent form otherwise (ten million is written 1.0E7).
Spark's own cast of a double to string produces exactly that form, so the key is a
pure built-in expression. NULL parts are skipped together with their separator, so
the key is never NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def jvm_text(col) -> Column:
    """A typed value as the text the JVM gives it (1.0E7, 52537.8, 721)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def trans_id(step, name_orig, amount) -> Column:
    """Lower-case hex MD5 of step, origin account and amount joined by '-'.

    step and amount may be typed columns (their JVM text is hashed) or raw text
    columns (hashed as written).
    """

    def part(x):
        return F.col(x) if isinstance(x, str) else x

    return F.md5(F.concat_ws("-", jvm_text(part(step)), part(name_orig), jvm_text(part(amount))))
