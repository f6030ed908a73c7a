"""Column expressions: parsing raw text, transaction keys, money in cents, calendar."""

from ledgerflow.functions.calendar import day_of_step, file_day, file_source, hour_of_step
from ledgerflow.functions.keys import jvm_text, trans_id
from ledgerflow.functions.money import cents, cents_sum, to_money
from ledgerflow.functions.parse import (
    double_of,
    finite,
    finite_double_of,
    int32_of,
    int64_of,
    is_int_text,
    is_number_text,
    label_of,
    label_or_word_of,
)

__all__ = [
    "cents",
    "cents_sum",
    "day_of_step",
    "double_of",
    "file_day",
    "file_source",
    "finite",
    "finite_double_of",
    "hour_of_step",
    "int32_of",
    "int64_of",
    "is_int_text",
    "is_number_text",
    "jvm_text",
    "label_of",
    "label_or_word_of",
    "to_money",
    "trans_id",
]
