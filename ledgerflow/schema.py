"""Column names and schemas shared by the whole library."""

from pyspark.sql import types as T

# The eleven fields of a delivered transaction line, in header order (header spelling kept).
RAW_FIELDS = [
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
]

# Raw fields that carry money.
MONEY_FIELDS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]

# Raw fields that carry 0/1 labels.
LABEL_FIELDS = ["isFraud", "isFlaggedFraud"]

# The five transaction type codes.
TYPE_CODES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

# Fact column name for each raw field: an explicit map, not an upper-casing rule.
FACT_NAME = {
    "step": "STEP",
    "type": "TYPE",
    "amount": "AMOUNT",
    "nameOrig": "NAME_ORIG",
    "oldbalanceOrg": "OLD_BALANCE_ORIG",
    "newbalanceOrig": "NEW_BALANCE_ORIG",
    "nameDest": "NAME_DEST",
    "oldbalanceDest": "OLD_BALANCE_DEST",
    "newbalanceDest": "NEW_BALANCE_DEST",
    "isFraud": "IS_FRAUD",
    "isFlaggedFraud": "IS_FLAGGED_FRAUD",
}

# The fact table, in column order.
FACT_COLUMNS = [
    "TRANS_ID",
    "STEP",
    "TYPE",
    "AMOUNT",
    "NAME_ORIG",
    "OLD_BALANCE_ORIG",
    "NEW_BALANCE_ORIG",
    "NAME_DEST",
    "OLD_BALANCE_DEST",
    "NEW_BALANCE_DEST",
    "IS_FRAUD",
    "IS_FLAGGED_FRAUD",
    "INGESTION_TIMESTAMP",
]

# The fact columns that describe a transaction (all but the load instant).
PAYLOAD_COLUMNS = FACT_COLUMNS[:-1]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("TRANS_ID", T.StringType(), False),
        T.StructField("STEP", T.IntegerType()),
        T.StructField("TYPE", T.StringType()),
        T.StructField("AMOUNT", T.DoubleType()),
        T.StructField("NAME_ORIG", T.StringType()),
        T.StructField("OLD_BALANCE_ORIG", T.DoubleType()),
        T.StructField("NEW_BALANCE_ORIG", T.DoubleType()),
        T.StructField("NAME_DEST", T.StringType()),
        T.StructField("OLD_BALANCE_DEST", T.DoubleType()),
        T.StructField("NEW_BALANCE_DEST", T.DoubleType()),
        T.StructField("IS_FRAUD", T.BooleanType()),
        T.StructField("IS_FLAGGED_FRAUD", T.BooleanType()),
        T.StructField("INGESTION_TIMESTAMP", T.TimestampType(), False),
    ]
)

# A day file as delivered: eleven text fields under a header.
DAY_FILE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_FIELDS])

# A file of the raw zone: the delivered line's origin, then its eleven fields as text.
RAW_ZONE_SCHEMA = T.StructType(
    [T.StructField("FILE_NAME", T.StringType()), T.StructField("LINE_NO", T.IntegerType())]
    + list(DAY_FILE_SCHEMA.fields)
)

# Columns of the feed table of delivered lines.
FEED_LINE_COLUMNS = ["file_name", "line_no"] + RAW_FIELDS

# One step is one hour; day D holds steps (D-1)*24+1 to D*24.
STEPS_PER_DAY = 24
