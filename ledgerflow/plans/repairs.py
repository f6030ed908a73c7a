"""Repairing quarantined lines where only one reading of a field is possible, and loading them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parse import NUMBER_TEXT, finite_double_of
from ledgerflow.operators.quality import WHITE, errors_column, small_or_none
from ledgerflow.operators.typing import to_fact
from ledgerflow.plans.loads import load_instant
from ledgerflow.plans.merge import VersionedTable
from ledgerflow.schema import LABEL_FIELDS, MONEY_FIELDS, RAW_FIELDS
from ledgerflow.sources.tables import append_fact
from ledgerflow.sources.workspace import materialize

# A number with a comma before each group of three digits: 1,250.00 or -12,000,000.
GROUPED_NUMBER = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?([eE][+-]?[0-9]+)?\z"
TRUE_WORD = r"(?i)^(true|t|yes|y)\z"
FALSE_WORD = r"(?i)^(false|f|no|n)\z"


def _repairs() -> dict[str, Column]:
    """Per field that can be repaired, its new text; NULL where the field is good or has no safe repair."""
    repairs = {"type": F.when(F.col("type") != F.col("known_type"), F.col("known_type"))}
    for f in MONEY_FIELDS:
        repairs[f] = F.when(F.col(f).rlike(GROUPED_NUMBER), F.replace(f, F.lit(","), F.lit("")))
    for f in LABEL_FIELDS:
        text, value = F.col(f), finite_double_of(f)
        is_one = text.rlike(TRUE_WORD) | (text.rlike(NUMBER_TEXT) & (value != 0))
        is_zero = text.rlike(FALSE_WORD) | (text.rlike(NUMBER_TEXT) & (value == 0))
        repairs[f] = F.when(~text.isin("0", "1"), F.when(is_one, "1").when(is_zero, "0"))
    return {f: repairs[f] for f in RAW_FIELDS if f in repairs}


def repaired_lines(rejected: DataFrame, types: DataFrame) -> DataFrame:
    """FILE_NAME, LINE_NO, ``original`` and repaired fields, REPAIRED (names of changed fields) and ERRORS_LEFT.

    A type gets the code that it equals after trimming and upper-casing, money loses the commas
    between groups of three digits, and labels written as words or other numbers become 1 or 0.
    Nulls are never filled, and nothing else changes.
    """
    codes = types.select(F.col("type_code").alias("known_type")).distinct()
    known = rejected.join(small_or_none(codes), F.upper(F.btrim("type", F.lit(WHITE))) == F.col("known_type"), "left")
    repairs = _repairs()
    names = F.array_compact(F.array(*[F.when(text.isNotNull(), F.lit(f)) for f, text in repairs.items()]))
    fields = [F.coalesce(repairs[f], f).alias(f) if f in repairs else F.col(f) for f in RAW_FIELDS]
    return known.select("FILE_NAME", "LINE_NO", F.struct(*RAW_FIELDS).alias("original"), names.alias("REPAIRED"), *fields).withColumn("ERRORS_LEFT", errors_column())


def reload_repaired(quarantine: VersionedTable, types: DataFrame, sink: str, at=None) -> DataFrame:
    """Load the quarantined lines that repairs make valid, and take them out of the quarantine.

    All other lines stay there with their original text and, as ERRORS, the rules that they still break.
    The quarantine moves to its new version last, after the load. Running this again loads nothing.
    Returns FILE_NAME, LINE_NO, REPAIRED and ERRORS_LEFT of each line that was in quarantine.
    """
    lines = materialize(repaired_lines(quarantine.read(), types), "repaired-lines")
    valid = F.size("ERRORS_LEFT") == 0
    append_fact(to_fact(lines.where(valid), load_instant(at)), sink)
    quarantine.write(lines.where(~valid).select("FILE_NAME", "LINE_NO", F.col("ERRORS_LEFT").alias("ERRORS"), "original.*"))
    return lines.select("FILE_NAME", "LINE_NO", "REPAIRED", "ERRORS_LEFT")
