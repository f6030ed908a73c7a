"""Column transforms for transaction files read with Spark's own type inference.

A headed day file read by ``read_transactions(spark, path, infer=True)`` has typed
columns in the header's names. These transforms turn it into fact rows step by step
and compose with ``DataFrame.transform``:

    read_transactions(spark, path).transform(with_trans_id).transform(with_ingestion_timestamp) ...

``to_fact_typed`` applies them all. The key is taken before any cast, on the
inferred types, so an amount column inferred as integer hashes ``100`` and a double
column hashes ``100.0`` or ``1.0E7``. Casts use ``try_cast``: a value that does not
fit becomes NULL instead of failing the load.
"""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.keys import trans_id
from ledgerflow.schema import FACT_COLUMNS, FACT_NAME, LABEL_FIELDS, MONEY_FIELDS


def with_trans_id(df: DataFrame) -> DataFrame:
    """Add TRANS_ID from step, nameOrig and amount in their current types' text."""
    return df.withColumn("TRANS_ID", trans_id("step", "nameOrig", "amount"))


def with_ingestion_timestamp(df: DataFrame, at: _dt.datetime = None) -> DataFrame:
    """Add INGESTION_TIMESTAMP, one instant for every row: ``at``, else the query's start."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("INGESTION_TIMESTAMP", stamp)


def cast_step(df: DataFrame) -> DataFrame:
    """step as a 32-bit integer; a value that does not fit becomes NULL."""
    return df.withColumn("step", F.col("step").try_cast("int"))


def cast_money(df: DataFrame) -> DataFrame:
    """The amount and the four balances as doubles, unrounded."""
    return df.withColumns({f: F.col(f).try_cast("double") for f in MONEY_FIELDS})


def cast_flags(df: DataFrame) -> DataFrame:
    """Both labels as booleans: 0 false, any other number true."""
    return df.withColumns({f: F.col(f).try_cast("boolean") for f in LABEL_FIELDS})


def to_fact_typed(df: DataFrame, at: _dt.datetime = None) -> DataFrame:
    """The thirteen fact columns, in order, from an inferred-type transaction file."""
    typed = df.transform(with_trans_id).transform(with_ingestion_timestamp, at)
    typed = typed.transform(cast_step).transform(cast_money).transform(cast_flags)
    renamed = {"TRANS_ID": "TRANS_ID", "INGESTION_TIMESTAMP": "INGESTION_TIMESTAMP"}
    renamed.update({v: k for k, v in FACT_NAME.items()})
    return typed.select(*[F.col(renamed[c]).alias(c) for c in FACT_COLUMNS])
