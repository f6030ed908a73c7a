"""Load jobs: land the feed in the raw zone, load the fact table, reload, archive, export and merge.

Each job works in a fresh folder below the session's shared checkpoint folder and
returns what it wrote, read back, so the result shows what a reader of the table
would see.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import day_of_step, file_day
from ledgerflow.jobs.common import FACT_CTE, LINES_CTE, deliveries, fact, feed, lines, sql_cents, sql_day, sql_finite_double, sql_money_sum, txn_types
from ledgerflow.jobs.fields import positive_amounts, with_processing_date
from ledgerflow.jobs.quality import CHECKED_CTE, ERRORS_SQL, MANIFEST_RECONCILIATION_SQL
from ledgerflow.jobs.reports import FRAUD_SUMMARY_SQL
from ledgerflow.functions.keys import trans_id
from ledgerflow.functions.money import cents_sum, to_money
from ledgerflow.operators import summaries
from ledgerflow.operators.quality import small_or_none, split_clean
from ledgerflow.operators.typing import fact_columns, to_fact
from ledgerflow.plans import backups, compaction, loads, repairs
from ledgerflow.plans.merge import BucketedTable, VersionedTable, latest_per_key, replace_partitions, upsert
from ledgerflow.schema import FACT_COLUMNS, LABEL_FIELDS, MONEY_FIELDS, RAW_FIELDS, RAW_ZONE_SCHEMA
from ledgerflow.sources import day_files, tables, zones
from ledgerflow.sources.feed import CSV_OPTIONS, CSV_READ_OPTIONS, PACKED, read_raw_zone
from ledgerflow.sources.workspace import ensure_checkpoint_dir, new_workspace
from ledgerflow.streaming.arrivals import CALENDAR_START, arrival_order


def entry_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed as day CSV files, load them into a Parquet fact table, summarize by type."""
    ws = new_workspace(spark, "entry_type_summary")
    loaded = loads.multi_day_load(spark, feed(spark, data_dir), ws)
    return summaries.fraud_summary(loaded)


ENTRY_TYPE_SUMMARY_SQL = FRAUD_SUMMARY_SQL


def multi_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every day, load all days in one job under the declared schema, return the fact table."""
    ws = new_workspace(spark, "multi_day_load")
    return loads.multi_day_load(spark, feed(spark, data_dir), ws)


def process_day(spark: SparkSession, data_dir: str, day: int = 1) -> DataFrame:
    """Land one day, load it typing each file by inference over its own values, return the rows."""
    ws = new_workspace(spark, "process_day")
    raw_root, sink = f"{ws}/raw", f"{ws}/fact"
    zones.land_raw(feed(spark, data_dir), raw_root, days=[day])
    loads.process_day(spark, raw_root, day, sink)
    return tables.read_fact(spark, sink)


def daily_land_and_load(spark: SparkSession, data_dir: str, day: int = 1) -> DataFrame:
    """Land one day into a raw zone that already holds the other days, then load that day."""
    ws = new_workspace(spark, "daily_land_and_load")
    raw_root, sink = f"{ws}/raw", f"{ws}/fact"
    src = feed(spark, data_dir)
    zones.land_raw(src, raw_root, days=[d for d in range(1, 32) if d != day])
    loads.run_day(spark, src, raw_root, day, sink)
    return tables.read_fact(spark, sink)


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every day of the feed in the raw zone and read the zone back."""
    ws = new_workspace(spark, "land_raw")
    zones.land_raw(feed(spark, data_dir), f"{ws}/raw")
    return read_raw_zone(spark, f"{ws}/raw").select("DAY", "FILE_NAME", *RAW_FIELDS)


LAND_RAW_SQL = f"""WITH {LINES_CTE}
SELECT TRY_CAST(regexp_extract(file_name, 'day([0-9]{{2}})', 1) AS INTEGER) AS DAY, file_name AS FILE_NAME,
       {", ".join(RAW_FIELDS)}
FROM lines"""


def raw_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines and stored bytes per day of a freshly landed raw zone."""
    ws = new_workspace(spark, "raw_manifest")
    zones.land_raw(feed(spark, data_dir), f"{ws}/raw")
    return zones.raw_manifest(spark, f"{ws}/raw")


def idempotent_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load days 1-15, then reload all days appending only the rows the table lacks."""
    ws = new_workspace(spark, "idempotent_reload")
    ensure_checkpoint_dir(spark)
    raw_root, sink = f"{ws}/raw", f"{ws}/fact"
    zones.land_raw(feed(spark, data_dir), raw_root)
    loads.load_days(spark, raw_root, range(1, 16), sink)
    batch = to_fact(read_raw_zone(spark, raw_root))
    return loads.reload_new_rows(spark, batch, sink)


def archive_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the fact rows by day twice (the second write replaces the first) and read back."""
    ws = new_workspace(spark, "archive_processed")
    loaded = loads.multi_day_load(spark, feed(spark, data_dir), f"{ws}/load")
    tables.archive(loaded, f"{ws}/archive")
    tables.archive(loaded, f"{ws}/archive")
    return tables.read_archive(spark, f"{ws}/archive")


def processed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export positive-amount lines as text with one processing instant, replacing the folder."""
    ws = new_workspace(spark, "processed_export")
    target = f"{ws}/processed"
    kept = with_processing_date(positive_amounts(lines(spark, data_dir)).select(*RAW_FIELDS))
    tables.export_csv(kept.limit(0), target)
    tables.export_csv(kept, target)
    schema = ", ".join(f"`{f}` string" for f in RAW_FIELDS) + ", PROCESSING_DATE timestamp"
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("enforceSchema", "false").csv(target)


def raw_string_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every delivered line as headed CSV and read it back with every field as text."""
    ws = new_workspace(spark, "raw_string_read")
    staged = f"{ws}/delivered"
    src = feed(spark, data_dir).select(
        F.col("file_name").alias("FILE_NAME"), F.col("line_no").cast("int").alias("LINE_NO"), *RAW_FIELDS
    )
    src.write.mode("errorifexists").options(**CSV_OPTIONS, **PACKED).csv(staged)
    return spark.read.schema(RAW_ZONE_SCHEMA).options(**CSV_READ_OPTIONS).option("enforceSchema", "false").csv(staged)


RAW_STRING_READ_SQL = f"""SELECT file_name AS FILE_NAME, CAST(line_no AS INTEGER) AS LINE_NO, {", ".join(RAW_FIELDS)}
FROM feed_lines"""


def output_repartition(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Rewrite the fact table as at most ``n`` files and read it back."""
    ws = new_workspace(spark, "output_repartition")
    # Keys and the load instant follow from the other columns, so they needn't move with the rows.
    moved = tables.resize(fact(spark, data_dir).drop("TRANS_ID", "INGESTION_TIMESTAMP"), n)
    keyed = moved.withColumns({"TRANS_ID": trans_id("STEP", "NAME_ORIG", "AMOUNT"), "INGESTION_TIMESTAMP": F.current_timestamp()})
    keyed.select(*FACT_COLUMNS).write.mode("errorifexists").options(**tables.STORED).parquet(f"{ws}/fact")
    return tables.read_fact(spark, f"{ws}/fact")


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the loaded batch to an empty fact table in two runs; the table then holds it twice."""
    ws = new_workspace(spark, "warehouse_append")
    raw_root, sink = f"{ws}/raw", f"{ws}/fact"
    zones.land_raw(feed(spark, data_dir), raw_root)
    loads.load_days(spark, raw_root, None, sink)
    loads.load_days(spark, raw_root, None, sink)
    return tables.read_fact(spark, sink)


FACT_BY_LINE_COLUMNS = ["FILE_NAME", "LINE_NO"] + FACT_COLUMNS[:-1]


def fact_merge_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the typed lines into a table keyed by (FILE_NAME, LINE_NO) in delivery order; return it.

    Each copy of a line goes with the delivery it came in (unlisted files last).
    The first deliveries are merged first and insert their keys; the second
    deliveries are merged next and update the keys they bring again; merging the
    second batch once more changes no row. The table is bucketed on the key, so
    each merge shuffles only the incoming lines.
    """
    ws = new_workspace(spark, "fact_merge_by_line")
    typed = arrival_order(feed(spark, data_dir), deliveries(spark, data_dir)).select(
        F.col("file_name").alias("FILE_NAME"),
        F.col("line_no").cast("int").alias("LINE_NO"),
        *fact_columns()[:-1],
        F.struct(F.col("ARRIVAL").isNull().alias("unlisted"), F.col("ARRIVAL").alias("at")).alias("_order"),
        F.col("COPY").alias("_copy"),
    )
    staged = f"{ws}/incoming"
    typed.write.options(**tables.STORED).partitionBy("_copy").parquet(staged)
    incoming = spark.read.parquet(staged)
    keys = ["FILE_NAME", "LINE_NO"]
    first = incoming.where(F.col("_copy") == 1).drop("_copy", "_order")
    again = latest_per_key(incoming.where(F.col("_copy") > 1).drop("_copy"), keys, "_order").drop("_order")
    table = BucketedTable(spark, f"{ws}/fact_by_line", keys)
    upsert(table, first, keys)
    upsert(table, again, keys)
    upsert(table, again, keys)
    return table.read().select(*FACT_BY_LINE_COLUMNS)


FACT_MERGE_BY_LINE_SQL = f"""WITH {FACT_CTE}
SELECT {", ".join(FACT_BY_LINE_COLUMNS)} FROM fact"""


def redelivery_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every line once by file day, then rewrite the days holding a redelivered file.

    Only the affected day partitions are rewritten (dynamic overwrite), each from
    all lines of that day counted once. Returns rows per day of the final archive
    and the number of that day's files delivered twice.
    """
    ws = new_workspace(spark, "redelivery_replace")
    path = f"{ws}/archive"
    src = lines(spark, data_dir)
    replace_partitions(to_fact(src, lineage=True).withColumnRenamed("FILE_DAY", "DAY"), path, "DAY")
    again = (
        deliveries(spark, data_dir)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("file_name", file_day("file_name").alias("DAY"))
    )
    affected = again.select("DAY").distinct()
    redo = to_fact(src, lineage=True).withColumnRenamed("FILE_DAY", "DAY").join(small_or_none(affected), "DAY", "left_semi")
    replace_partitions(redo, path, "DAY")
    per_day = spark.read.parquet(path).groupBy(F.col("DAY").cast("int").alias("DAY")).agg(F.count(F.lit(1)).alias("N_ROWS"))
    replaced = again.groupBy("DAY").agg(F.count(F.lit(1)).alias("N_REPLACED_FILES"))
    return per_day.join(replaced, "DAY", "left").select(
        "DAY", "N_ROWS", F.coalesce(F.col("N_REPLACED_FILES"), F.lit(0)).cast("bigint").alias("N_REPLACED_FILES")
    )


_FILE_DAY = "TRY_CAST(regexp_extract(file_name, 'day([0-9]{2})', 1) AS INTEGER)"

REDELIVERY_REPLACE_SQL = f"""WITH {LINES_CTE},
r AS (SELECT {_FILE_DAY} AS DAY, count(*) AS N FROM lines GROUP BY 1),
a AS (SELECT {_FILE_DAY} AS DAY, count(*) AS N FROM (SELECT file_name FROM feed_files GROUP BY file_name HAVING count(*) > 1) GROUP BY 1)
SELECT r.DAY, CAST(r.N AS BIGINT) AS N_ROWS, CAST(coalesce(a.N, 0) AS BIGINT) AS N_REPLACED_FILES
FROM r LEFT JOIN a ON r.DAY IS NOT DISTINCT FROM a.DAY"""


def account_balance_upsert(spark: SparkSession, data_dir: str, day_batches=None, buckets=None) -> DataFrame:
    """Merge each day's origin balances into an account table, days in order; return the table.

    Each merge keeps, per account, the row with the largest (STEP, file day, file
    name, line number) and adds up the row counts, so merging day by day gives the
    same table as one merge of everything. ``day_batches`` groups days into merges
    (default: one merge per day, 1 to 31). The typed rows are staged once,
    partitioned by file day, so each merge reads only its own days.

    The account table is bucketed on NAME_ORIG (``buckets`` files, default the
    shuffle partition count). A merge pre-aggregates the day's rows per account,
    shuffles only that, and full-outer-joins it bucket by bucket with the table:
    accounts on both sides are updated, accounts only in the day are inserted, and
    the table itself is read in place rather than shuffled again every day.
    """
    ws = new_workspace(spark, "account_balance_upsert")
    staged = f"{ws}/by_day"
    fact(spark, data_dir, lineage=True).where(
        F.col("NAME_ORIG").isNotNull() & F.col("STEP").isNotNull() & F.col("NEW_BALANCE_ORIG").isNotNull()
    ).select("NAME_ORIG", "STEP", "FILE_DAY", "FILE_NAME", "LINE_NO", "NEW_BALANCE_ORIG").write.partitionBy(
        "FILE_DAY"
    ).parquet(staged)
    rows = spark.read.parquet(staged)
    rank = F.struct("STEP", "FILE_DAY", "FILE_NAME", "LINE_NO")
    table = BucketedTable(spark, f"{ws}/accounts", ["NAME_ORIG"], buckets)
    batches = day_batches or [[d] for d in range(1, 32)]
    for days in batches:
        part = rows.where(F.col("FILE_DAY").isin(list(days)))
        batch = part.groupBy("NAME_ORIG").agg(
            F.max_by(F.struct(rank.alias("r"), F.col("NEW_BALANCE_ORIG").alias("b")), rank).alias("last"),
            F.count(F.lit(1)).alias("N_TXN"),
        )
        if table.name is not None:
            old, new = table.read().alias("t"), batch.alias("d")
            batch = old.join(new, "NAME_ORIG", "full").select(
                "NAME_ORIG",
                F.greatest(F.col("t.last"), F.col("d.last")).alias("last"),
                (F.coalesce(F.col("t.N_TXN"), F.lit(0)) + F.coalesce(F.col("d.N_TXN"), F.lit(0))).alias("N_TXN"),
            )
        table.write(batch)
    return table.read().select(
        "NAME_ORIG", F.col("last.r.STEP").alias("LAST_STEP"), F.col("last.b").alias("BALANCE"), F.col("N_TXN").cast("bigint").alias("N_TXN")
    )


ACCOUNT_BALANCE_UPSERT_SQL = f"""WITH {FACT_CTE},
r AS (SELECT * FROM fact WHERE NAME_ORIG IS NOT NULL AND STEP IS NOT NULL AND NEW_BALANCE_ORIG IS NOT NULL
      AND FILE_DAY BETWEEN 1 AND 31)
SELECT NAME_ORIG, max(STEP) AS LAST_STEP,
       arg_max(NEW_BALANCE_ORIG, (STEP, FILE_DAY, FILE_NAME, LINE_NO)) AS BALANCE, CAST(count(*) AS BIGINT) AS N_TXN
FROM r GROUP BY NAME_ORIG"""


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean lines into the fact table and write rejected ones, with reasons, to quarantine.

    Returns the quarantine table. Both writes come from one validated view of
    the lines; clean and rejected lines partition the input.
    """
    ws = new_workspace(spark, "quarantine_bad_rows")
    clean, rejected = split_clean(lines(spark, data_dir))
    tables.append_fact(to_fact(clean, at=loads.load_instant()), f"{ws}/fact")
    rejected.write.mode("errorifexists").parquet(f"{ws}/quarantine")
    return spark.read.parquet(f"{ws}/quarantine")


QUARANTINE_BAD_ROWS_SQL = f"""WITH {CHECKED_CTE}
SELECT file_name AS FILE_NAME, CAST(line_no AS INTEGER) AS LINE_NO, ERRORS, {", ".join(RAW_FIELDS)}
FROM checked WHERE len(ERRORS) > 0"""


def csv_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole history from headed CSV files, one per source and day, typing each file by inference."""
    ws = new_workspace(spark, "csv_history_backfill")
    day_files.write_day_files(feed(spark, data_dir), f"{ws}/files")
    loads.load_inferred(day_files.read_day_files(spark, f"{ws}/files"), f"{ws}/fact")
    return tables.read_fact(spark, f"{ws}/fact")


def gated_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files but those with a wrong line count, quarantine bad lines, and report each file's outcome."""
    ws = new_workspace(spark, "gated_file_load")
    return loads.gated_load(lines(spark, data_dir), deliveries(spark, data_dir), f"{ws}/fact", f"{ws}/quarantine")


GATED_FILE_LOAD_SQL = f"""WITH m AS ({MANIFEST_RECONCILIATION_SQL}),
b AS (
  WITH {CHECKED_CTE}
  SELECT file_name AS FILE_NAME, count(*) FILTER (WHERE len(ERRORS) > 0) AS N_BAD FROM checked GROUP BY file_name
),
o AS (
  SELECT m.FILE_NAME, ACTUAL_ROWS AS N_LINES, N_BAD,
         CASE WHEN ACTUAL_ROWS = 0 THEN 'missing' WHEN ROWS_OK IS NOT DISTINCT FROM false THEN 'held' ELSE 'loaded' END AS OUTCOME
  FROM m LEFT JOIN b ON m.FILE_NAME = b.FILE_NAME
)
SELECT FILE_NAME, OUTCOME, N_LINES, CASE WHEN OUTCOME = 'loaded' THEN N_LINES - N_BAD ELSE 0 END AS N_LOADED,
       CASE WHEN OUTCOME = 'loaded' THEN N_BAD ELSE 0 END AS N_REJECTED
FROM o"""


def load_by_file_day(rows: DataFrame, path: str) -> None:
    """Append fact rows to a table partitioned by DAY in one load per FILE_DAY, each with its own load instant.

    The rows are staged once by FILE_DAY, so that each load reads only its own day.
    """
    spark = rows.sparkSession
    staged = new_workspace(spark, "by-file-day")
    rows.write.partitionBy("FILE_DAY").parquet(staged)
    staged = spark.read.parquet(staged)
    for (day,) in staged.select("FILE_DAY").distinct().orderBy("FILE_DAY").collect():
        load = staged.where(F.col("FILE_DAY").eqNullSafe(F.lit(day))).withColumn("INGESTION_TIMESTAMP", F.lit(loads.load_instant()))
        load.select(*FACT_COLUMNS, event_day().alias("DAY")).write.mode("append").partitionBy("DAY").parquet(path)


def event_day():
    """The day of a row's STEP, NULL for steps below 1."""
    return F.when(F.col("STEP") >= 1, day_of_step("STEP"))


def fact_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a fact table that daily loads left in many small files; report rows and files per day."""
    ws = new_workspace(spark, "fact_table_compaction")
    load_by_file_day(fact(spark, data_dir, lineage=True), f"{ws}/v1")
    compaction.compact_days(spark, f"{ws}/v1", f"{ws}/v2")
    files = {v: compaction.day_files(spark, f"{ws}/{v}").select(F.col("DAY").alias(v), F.col("FILES").alias(f"FILES_{v}")) for v in ("v1", "v2")}
    rows = spark.read.parquet(f"{ws}/v2").groupBy(F.col("DAY").cast("int").alias("DAY")).agg(
        F.count(F.lit(1)).alias("N_ROWS"),
        F.count_distinct("INGESTION_TIMESTAMP").alias("N_LOADS"),
        to_money(cents_sum("AMOUNT")).alias("TOTAL_AMOUNT"),
    )
    for v, days in files.items():
        rows = rows.join(days, F.col("DAY").eqNullSafe(F.col(v)), "left")
    return rows.select("DAY", "N_ROWS", "N_LOADS", "TOTAL_AMOUNT", F.col("FILES_v1").alias("FILES_BEFORE"), F.col("FILES_v2").alias("FILES_AFTER"))


# The report's columns that don't depend on how many files a write makes.
COMPACTED_DAYS_SQL = f"""WITH {FACT_CTE}
SELECT CASE WHEN STEP >= 1 THEN {sql_day()} END AS DAY, CAST(count(*) AS BIGINT) AS N_ROWS,
       CAST(count(DISTINCT FILE_DAY) AS BIGINT) AS N_LOADS, {sql_money_sum('AMOUNT')} AS TOTAL_AMOUNT
FROM fact GROUP BY 1"""


def quarantine_repair_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean lines, then those in quarantine that a safe repair makes valid; report every rejected line."""
    ws = new_workspace(spark, "quarantine_repair_reload")
    clean, rejected = split_clean(lines(spark, data_dir))
    tables.append_fact(to_fact(clean, at=loads.load_instant()), f"{ws}/fact")
    quarantine = VersionedTable(spark, f"{ws}/quarantine")
    quarantine.write(rejected)
    return repairs.reload_repaired(quarantine, txn_types(spark, data_dir), f"{ws}/fact")


def _repaired_label(f: str) -> str:
    number = sql_finite_double(f)
    return f"""CASE WHEN {f} IN ('0', '1') THEN NULL WHEN lower({f}) IN ('true', 't', 'yes', 'y') OR {number} <> 0 THEN '1'
       WHEN lower({f}) IN ('false', 'f', 'no', 'n') OR {number} = 0 THEN '0' END"""


_REPAIRS_SQL = {
    "type": "CASE WHEN type NOT IN (SELECT type_code FROM txn_types) THEN (SELECT any_value(type_code) FROM txn_types WHERE type_code = upper(trim(type, E' \\t\\n\\r\\f\\v'))) END",
    **{f: f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+([.][0-9]*)?([eE][+-]?[0-9]+)?') THEN replace({f}, ',', '') END" for f in MONEY_FIELDS},
    **{f: _repaired_label(f) for f in LABEL_FIELDS},
}
_REPAIRED_FIELDS = [f for f in RAW_FIELDS if f in _REPAIRS_SQL]

QUARANTINE_REPAIR_RELOAD_SQL = f"""WITH {CHECKED_CTE},
n AS (SELECT *, {", ".join(f"{_REPAIRS_SQL[f]} AS new_{f}" for f in _REPAIRED_FIELDS)} FROM checked WHERE len(ERRORS) > 0),
r AS (
  SELECT * EXCLUDE (ERRORS) REPLACE ({", ".join(f"coalesce(new_{f}, {f}) AS {f}" for f in _REPAIRED_FIELDS)}),
         list_filter([{", ".join(f"CASE WHEN new_{f} IS NOT NULL THEN '{f}' END" for f in _REPAIRED_FIELDS)}], lambda x: x IS NOT NULL) AS REPAIRED
  FROM n
)
SELECT file_name AS FILE_NAME, CAST(line_no AS INTEGER) AS LINE_NO, REPAIRED, {ERRORS_SQL} AS ERRORS_LEFT FROM r"""


def entry_dates(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line with ENTERED: the date of its file's first delivery, or for unlisted files the one after its day.

    An unlisted file without a day in its name counts as one of the day before the first.
    """
    first = deliveries.groupBy("file_name").agg(F.to_date(F.min("delivered_at")).alias("listed"))
    after = F.date_add(F.lit(CALENDAR_START.date()), F.coalesce(file_day("file_name"), F.lit(0)))
    return lines.join(first, "file_name", "left").withColumn("ENTERED", F.coalesce("listed", after)).drop("listed")


def archive_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each date's arrivals by file day, back up the days that gained rows, and check what the backups restore."""
    ws = new_workspace(spark, "archive_backup_restore")
    dated = entry_dates(deliveries(spark, data_dir), lines(spark, data_dir))
    dated.select(*fact_columns()[:-1], file_day("file_name").alias("DAY"), "ENTERED").write.options(**tables.STORED).partitionBy("ENTERED").parquet(f"{ws}/arrived")
    arrived = spark.read.parquet(f"{ws}/arrived")
    changed = arrived.groupBy("ENTERED").agg(F.collect_set("DAY").alias("days"), F.bool_or(F.col("DAY").isNull()).alias("undated")).orderBy("ENTERED")
    instants = {}
    for date, days, undated in changed.collect():
        instants[date] = loads.load_instant()
        load = arrived.where(F.col("ENTERED") == F.lit(date)).withColumn("INGESTION_TIMESTAMP", F.lit(instants[date]))
        load.select(*FACT_COLUMNS, "DAY").write.mode("append").options(**tables.STORED).partitionBy("DAY").parquet(f"{ws}/archive")
        backups.back_up(spark, f"{ws}/archive", f"{ws}/backups", date, days + [None] * undated)
    return backups.backup_report(spark, f"{ws}/archive", f"{ws}/backups", instants)


ARCHIVE_BACKUP_RESTORE_SQL = f"""WITH {FACT_CTE},
d AS (SELECT file_name AS F, CAST(min(delivered_at) AS DATE) AS D FROM feed_files GROUP BY 1),
r AS (
  SELECT coalesce(D, DATE '2025-01-01' + coalesce(FILE_DAY, 0)) AS D, FILE_DAY AS P, count(*) AS N, sum({sql_cents('AMOUNT')}) AS M
  FROM fact LEFT JOIN d ON F = FILE_NAME GROUP BY 1, 2
),
c AS (SELECT a.D, a.P, sum(b.N) AS N FROM r a JOIN r b ON a.P IS NOT DISTINCT FROM b.P AND b.D <= a.D GROUP BY 1, 2),
t AS (SELECT a.D, sum(N) AS N, CAST(coalesce(sum(M), 0) AS DOUBLE) AS M FROM (SELECT DISTINCT D FROM r) a JOIN r b ON b.D <= a.D GROUP BY 1)
SELECT c.D AS BACKUP_DATE, count(*) AS N_PARTITIONS, CAST(sum(c.N) AS BIGINT) AS N_COPIED, CAST(any_value(t.N) AS BIGINT) AS N_ROWS, any_value(t.M) AS TOTAL_AMOUNT
FROM c JOIN t ON c.D = t.D GROUP BY 1"""
