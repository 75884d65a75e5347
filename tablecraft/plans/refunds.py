"""The dated refund report: Backup, Cash and Non_Cash datasets drawn from one refund extract.

``refund_records`` holds one row per refund disbursement, as returned by the operational
refund query. Amounts are inputs; the report selects, renames and totals them:

- Backup: thirteen columns for every refund, two renamed, and one totals row last.
- Cash: every refund in the servicer layout, advice 2 and an empty transmittal notice.
- Non_Cash: refunds with advice 3, the written-off amount as the amount, transaction 1027.

The Cash and Non_Cash rosters are headed by three banner lines naming the roster file
after the latest Friday. Exports keep the source system's column labels, spelling
included, and write each dataset with one distributed write.
"""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from tablecraft.functions import last_weekday, report_stamp, roster_stamp
from tablecraft.operators.relational import append_totals_row, insert_constant, select_rename
from tablecraft.session import new_run_path
from tablecraft.sources.sinks import read_csv_dataset, write_csv_dataset
from tablecraft.sources.stored_query import run_stored_query
from tablecraft.sources.tables import read_table, register_tables

REFUNDS = "refund_records"

# Money columns of the Backup dataset, totalled in its last row.
BACKUP_MONEY = ["refund_from_school", "risk_share", "fee_refund", "write_off", "cashout", "total_refund"]

BACKUP_COLUMNS = [
    "company_id", "reference_id", "school", "school_refund", "refund_pct", "risk_share", "fee_refund",
    "write_off", "cashout", "total_refund", "effective_date", "withdrawal_date", "incomplete_reason",
]
BACKUP_RENAMES = {"school_refund": "refund_from_school", "refund_pct": "refund_percent"}

# Export labels: the source system's original column names, spelling and spacing kept.
EXPORT_LABELS = {
    "company_id": "company ID",
    "reference_id": "GDS Reference ID",
    "school": "School",
    "refund_from_school": "Refund from school",
    "refund_percent": "Refund %",
    "risk_share": "Refund Risk Share",
    "fee_refund": "Refund O_fee Manually",
    "write_off": "company write off amount - servicer non-cash",
    "cashout": "servicer Cashout - Without  O Fee",
    "total_refund": "Total refund amount",
    "effective_date": "Effective Date",
    "withdrawal_date": "Withdrawal Date",
    "incomplete_reason": "refund_incomplete_reason",
    "ssn": "SSN",
    "sequence_no": "Sequence #",
    "disbursement_date": "Disbursement Date",
    "transaction_code": "Transaction",
    "institution_id": "Instituition ID",
    "transmittal_notice": "Transmittal Notice",
    "advice": "Advice",
    "separation_date": "Seperation Date",
    "refund_cancel_amount": "Refund/Cancel Amount",
}

CASH_ADVICE = 2
NON_CASH_ADVICE = 3
NON_CASH_TRANSACTION = 1027

# Banner lines above the rosters; {roster} is the latest Friday as MMddyyyy.
BANNER_NAMING = "File Naming Convention: company.Refund.Roster.{roster}.csv"
BANNER_FORMAT = "File Format: CSV"
BANNER_LEGEND = {
    "Cash": "Cancellation (1045)/Refund (1040)",
    "Non_Cash": "Non Cash Cancellation - 1027",
}
REPORT_SUFFIX = " refunds"

# SQL shipped with the library for the stored-query job.
REFUNDS_BETWEEN_SQL_FILE = Path(__file__).with_name("refunds_disbursed_between.sql")


def backup_dataset(refunds: DataFrame) -> DataFrame:
    """Thirteen columns per refund, then one row of exact money totals (NULL counted as 0)."""
    rows = select_rename(refunds, BACKUP_COLUMNS, BACKUP_RENAMES)
    return append_totals_row(rows, BACKUP_MONEY)


def cash_roster_of(refunds: DataFrame) -> DataFrame:
    """Every refund in the servicer layout, advice 2, with an empty transmittal notice."""
    rows = select_rename(
        refunds,
        ["reference_id", "school", "ssn", "sequence_no", "disbursement_date", "cashout", "transaction_code",
         "institution_id", "withdrawal_date"],
        {"withdrawal_date": "separation_date"},
    )
    rows = insert_constant(rows, "advice", CASH_ADVICE, IntegerType(), after="institution_id")
    return insert_constant(rows, "transmittal_notice", None, StringType(), after="institution_id")


def non_cash_roster_of(refunds: DataFrame) -> DataFrame:
    """Refunds with advice 3: the written-off amount as the amount, transaction code 1027."""
    rows = refunds.filter(F.col("advice") == NON_CASH_ADVICE)
    rows = select_rename(
        rows,
        ["company_id", "reference_id", "school", "ssn", "sequence_no", "disbursement_date", "write_off",
         "transaction_code", "institution_id", "withdrawal_date"],
        {"withdrawal_date": "separation_date", "write_off": "refund_cancel_amount"},
    )
    rows = rows.withColumn("transaction_code", F.lit(NON_CASH_TRANSACTION).cast("int"))
    rows = insert_constant(rows, "advice", NON_CASH_ADVICE, IntegerType(), after="institution_id")
    return insert_constant(rows, "transmittal_notice", None, StringType(), after="institution_id")


def refund_backup_report(spark: SparkSession, folder: str) -> DataFrame:
    """The Backup dataset: thirteen columns per refund and a last row of money totals."""
    return backup_dataset(read_table(spark, folder, REFUNDS))


def refund_cash_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The Cash roster: every refund in the servicer layout with advice 2."""
    return cash_roster_of(read_table(spark, folder, REFUNDS))


def refund_non_cash_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The Non_Cash roster: refunds with advice 3, written-off amount as the amount, transaction 1027."""
    return non_cash_roster_of(read_table(spark, folder, REFUNDS))


_BACKUP_COLS_SQL = (
    "company_id, reference_id, school, school_refund AS refund_from_school, refund_pct AS refund_percent, "
    "risk_share, fee_refund, write_off, cashout, total_refund, effective_date, withdrawal_date, incomplete_reason"
)

REFUND_BACKUP_REPORT_SQL = f"""
SELECT {_BACKUP_COLS_SQL} FROM refund_records
UNION ALL
SELECT NULL, NULL, NULL,
       CAST(coalesce(sum(school_refund), 0) AS DECIMAL(18,2)), NULL,
       CAST(coalesce(sum(risk_share), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(fee_refund), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(write_off), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(cashout), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(total_refund), 0) AS DECIMAL(18,2)), NULL, NULL, NULL
FROM refund_records
"""

REFUND_CASH_ROSTER_SQL = """
SELECT reference_id, school, ssn, sequence_no, disbursement_date, cashout, transaction_code, institution_id,
       CAST(NULL AS VARCHAR) AS transmittal_notice, 2 AS advice, withdrawal_date AS separation_date
FROM refund_records
"""

REFUND_NON_CASH_ROSTER_SQL = """
SELECT company_id, reference_id, school, ssn, sequence_no, disbursement_date, write_off AS refund_cancel_amount,
       1027 AS transaction_code, institution_id, CAST(NULL AS VARCHAR) AS transmittal_notice, 3 AS advice,
       withdrawal_date AS separation_date
FROM refund_records WHERE advice = 3
"""


def school_totals(refunds: DataFrame) -> DataFrame:
    """Money totals per school (exact decimals, NULL counted as 0) and the non-cash count."""
    money = ["school_refund", "risk_share", "fee_refund", "write_off", "cashout", "total_refund"]
    return refunds.groupBy("school").agg(
        F.count(F.lit(1)).alias("n_refunds"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)").alias(c) for c in money],
        F.count_if(F.col("advice") == NON_CASH_ADVICE).alias("n_non_cash"),
    )


def refund_totals_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Money totals and non-cash counts per school."""
    return school_totals(read_table(spark, folder, REFUNDS))


REFUND_TOTALS_BY_SCHOOL_SQL = """
SELECT school, count(*) AS n_refunds,
       CAST(sum(coalesce(school_refund, 0)) AS DECIMAL(28,2)) AS school_refund,
       CAST(sum(coalesce(risk_share, 0)) AS DECIMAL(28,2)) AS risk_share,
       CAST(sum(coalesce(fee_refund, 0)) AS DECIMAL(28,2)) AS fee_refund,
       CAST(sum(coalesce(write_off, 0)) AS DECIMAL(28,2)) AS write_off,
       CAST(sum(coalesce(cashout, 0)) AS DECIMAL(28,2)) AS cashout,
       CAST(sum(coalesce(total_refund, 0)) AS DECIMAL(28,2)) AS total_refund,
       count(*) FILTER (WHERE advice = 3) AS n_non_cash
FROM refund_records GROUP BY school
"""


def roster_reconciliation(refunds: DataFrame) -> DataFrame:
    """Per disbursement date: the Backup money beside the roster amounts drawn from it.

    The Cash roster carries every refund's cashout and the Non_Cash roster the written-off
    amount of refunds with advice 3, so their totals can be checked against the Backup
    before the rosters are sent. Exact decimals; NULL amounts count as 0.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    non_cash = F.col("advice") == NON_CASH_ADVICE
    return refunds.groupBy("disbursement_date").agg(
        F.count(F.lit(1)).alias("n_refunds"),
        F.sum(F.coalesce("cashout", zero)).cast("decimal(28,2)").alias("backup_cashout"),
        F.sum(F.coalesce("write_off", zero)).cast("decimal(28,2)").alias("backup_write_off"),
        F.count(F.lit(1)).alias("n_cash_rows"),
        F.sum(F.coalesce("cashout", zero)).cast("decimal(28,2)").alias("cash_roster_amount"),
        F.count_if(non_cash).alias("n_non_cash_rows"),
        F.sum(F.when(non_cash, F.coalesce("write_off", zero)).otherwise(zero)).cast("decimal(28,2)").alias(
            "non_cash_roster_amount"
        ),
    )


def refund_roster_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per disbursement date, Backup totals beside the Cash and Non_Cash roster amounts."""
    return roster_reconciliation(read_table(spark, folder, REFUNDS))


REFUND_ROSTER_RECONCILIATION_SQL = """
SELECT disbursement_date, count(*) AS n_refunds,
       CAST(sum(coalesce(cashout, 0)) AS DECIMAL(28,2)) AS backup_cashout,
       CAST(sum(coalesce(write_off, 0)) AS DECIMAL(28,2)) AS backup_write_off,
       count(*) AS n_cash_rows,
       CAST(sum(coalesce(cashout, 0)) AS DECIMAL(28,2)) AS cash_roster_amount,
       count(*) FILTER (WHERE advice = 3) AS n_non_cash_rows,
       CAST(sum(CASE WHEN advice = 3 THEN coalesce(write_off, 0) ELSE 0 END) AS DECIMAL(28,2)) AS non_cash_roster_amount
FROM refund_records GROUP BY disbursement_date
"""


BANNER_SCHEMA = StructType(
    [StructField("dataset", StringType(), False), StructField("line_no", IntegerType(), False),
     StructField("text", StringType(), False)]
)


def report_banners(spark: SparkSession, as_of: _dt.date) -> DataFrame:
    """The six banner lines of the Cash and Non_Cash rosters for a report date.

    The roster date is the latest Friday on or before ``as_of``, computed by Spark.
    """
    day = spark.createDataFrame([(as_of,)], StructType([StructField("as_of", DateType(), False)]))
    roster = roster_stamp(last_weekday("as_of"))
    naming = F.format_string(BANNER_NAMING.replace("{roster}", "%s"), roster)
    lines = []
    for dataset, legend in BANNER_LEGEND.items():
        for line_no, text in ((1, naming), (2, F.lit(BANNER_FORMAT)), (3, F.lit(legend))):
            lines.append(F.struct(F.lit(dataset).alias("dataset"), F.lit(line_no).alias("line_no"), text.alias("text")))
    return day.select(F.explode(F.array(*lines)).alias("b")).select("b.*")


def report_name(spark: SparkSession, as_of: _dt.date) -> str:
    """``yyyy.MM.dd refunds`` for the report date."""
    day = spark.createDataFrame([(as_of,)], StructType([StructField("as_of", DateType(), False)]))
    return day.select(report_stamp("as_of").alias("s")).first()["s"] + REPORT_SUFFIX


def _labelled(df: DataFrame) -> list[str]:
    return [EXPORT_LABELS[c] for c in df.columns]


def export_report(refunds: DataFrame, root: str, as_of: _dt.date) -> DataFrame:
    """Write Backup, Cash and Non_Cash as CSV datasets with exact labels, plus the banners.

    Layout: ``<root>/<yyyy.MM.dd refunds>/<dataset>/`` and ``.../banners/``. Returns one
    row per dataset with the rows read back from what was written. The report folder must
    not exist yet: an earlier report is never overwritten.
    """
    spark = refunds.sparkSession
    name = report_name(spark, as_of)
    base = f"{root.rstrip('/')}/{name}"
    datasets = {
        "Backup": backup_dataset(refunds),
        "Cash": cash_roster_of(refunds),
        "Non_Cash": non_cash_roster_of(refunds),
    }
    for dataset, df in datasets.items():
        write_csv_dataset(df, f"{base}/{dataset}", _labelled(df))
    write_csv_dataset(report_banners(spark, as_of), f"{base}/banners", ["dataset", "line_no", "text"])
    counts = [
        read_csv_dataset(spark, f"{base}/{dataset}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(dataset).alias("dataset"),
            F.lit(name).alias("report_name"),
            F.col("row_count").cast("bigint"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for dataset, df in datasets.items()
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


# Default report date when none is given: a day inside the refunds' span.
DEFAULT_AS_OF = _dt.date(2024, 2, 20)


def refund_report_export(
    spark: SparkSession, folder: str, as_of: _dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Write the dated report (Backup, Cash, Non_Cash and banners) as CSV; return rows written per dataset."""
    return export_report(read_table(spark, folder, REFUNDS), root or new_run_path(spark, "refund_report"), as_of)


def refunds_disbursed_between(
    spark: SparkSession, folder: str, start: _dt.date | None = None, end: _dt.date | None = None
) -> DataFrame:
    """Run the stored refund query with its date parameters bound; None leaves a side open."""
    register_tables(spark, folder, [REFUNDS])
    return run_stored_query(spark, REFUNDS_BETWEEN_SQL_FILE, {"start_date": start, "end_date": end})


def stored_query_run(
    spark: SparkSession, folder: str, start: _dt.date | None = None, end: _dt.date | None = None
) -> DataFrame:
    """Run the bundled refund query, for disbursements of a period or all that have a date."""
    return refunds_disbursed_between(spark, folder, start, end)


STORED_QUERY_RUN_SQL = """
SELECT * FROM refund_records WHERE disbursement_date IS NOT NULL
"""


def roster_exceptions(refunds: DataFrame) -> DataFrame:
    """Refunds to settle before the rosters go out, with what is wrong with each.

    Rows that share a reference are copies of one refund; the smallest of them stands for it.
    """
    copied = ["company_id", "cashout", "write_off", "advice", "withdrawal_date"]
    grouped = refunds.groupBy("reference_id").agg(F.count("*").alias("n_rows"), F.min(F.struct(*copied)).alias("row"))
    written_off = F.coalesce(F.col("write_off") != 0, F.lit(False))
    non_cash = F.coalesce(F.col("advice") == NON_CASH_ADVICE, F.lit(False))
    found = grouped.select("reference_id", "n_rows", "row.*").select(
        "reference_id", "company_id", "cashout", "write_off", "advice", "n_rows",
        (F.col("n_rows") > 1).alias("listed_repeatedly"),
        (written_off & ~non_cash).alias("write_off_unlisted"),
        (non_cash & ~written_off).alias("write_off_missing"),
        F.col("withdrawal_date").isNull().alias("no_separation_date"),
    )
    return found.where("listed_repeatedly OR write_off_unlisted OR write_off_missing OR no_separation_date")


def refund_roster_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds listed twice, written off but not on the non-cash roster, or without a separation date."""
    return roster_exceptions(read_table(spark, folder, REFUNDS))


REFUND_ROSTER_EXCEPTIONS_SQL = """
WITH g AS (
  SELECT reference_id, any_value(company_id) AS company_id, any_value(cashout) AS cashout,
         any_value(write_off) AS write_off, any_value(advice) AS advice, count(*) AS n_rows,
         any_value(withdrawal_date) AS withdrawal_date
  FROM refund_records GROUP BY reference_id),
f AS (
  SELECT reference_id, company_id, cashout, write_off, advice, n_rows, n_rows > 1 AS listed_repeatedly,
         coalesce(write_off, 0) <> 0 AND coalesce(advice, 0) <> 3 AS write_off_unlisted,
         coalesce(advice, 0) = 3 AND coalesce(write_off, 0) = 0 AS write_off_missing,
         withdrawal_date IS NULL AS no_separation_date
  FROM g)
SELECT * FROM f WHERE listed_repeatedly OR write_off_unlisted OR write_off_missing OR no_separation_date
"""


HELD_BACK = "write_off_unlisted OR write_off_missing OR no_separation_date"
LINE_COLUMNS = [
    "company_id", "reference_id", "school", "ssn", "sequence_no", "disbursement_date", "refund_cancel_amount",
    "transaction_code", "institution_id", "transmittal_notice", "advice", "separation_date",
]


def roster_lines(refunds: DataFrame) -> DataFrame:
    """The servicer's roster: a cash line for each settled refund, and a non-cash one where it has one.

    Copies of a refund count once. Those with a finding of ``roster_exceptions`` other than
    being listed repeatedly are left out.
    """
    held = roster_exceptions(refunds).where(HELD_BACK).select(F.col("reference_id").alias("held"))
    once = refunds.groupBy("reference_id").agg(F.min(F.struct(*refunds.columns)).alias("refund"))
    settled = once.join(held, F.col("reference_id").eqNullSafe(F.col("held")), "left_anti").select("refund.*")
    line = lambda amount, code, advice: F.struct(
        F.col(amount).alias("refund_cancel_amount"), code.cast("int").alias("line_code"), F.lit(advice).alias("line_advice")
    )
    non_cash = F.when(F.col("advice") == NON_CASH_ADVICE, line("write_off", F.lit(NON_CASH_TRANSACTION), NON_CASH_ADVICE))
    lines = F.array_compact(F.array(line("cashout", F.col("transaction_code"), CASH_ADVICE), non_cash))
    return settled.select("*", F.explode(lines).alias("line")).withColumns(
        {
            "refund_cancel_amount": F.col("line.refund_cancel_amount"),
            "transaction_code": F.col("line.line_code"),
            "advice": F.col("line.line_advice"),
            "transmittal_notice": F.lit(None).cast("string"),
            "separation_date": F.col("withdrawal_date"),
        }
    ).select(*LINE_COLUMNS)


def deliver_roster(refunds: DataFrame, root: str, as_of: _dt.date) -> DataFrame:
    """Write the roster as CSV under its dated name, and refunds held back with their findings.

    The name carries the latest Friday on or before ``as_of``. Returns the roster's lines.
    """
    friday = as_of - _dt.timedelta(days=(as_of.weekday() - 4) % 7)
    lines = roster_lines(refunds)
    write_csv_dataset(lines, f"{root}/company.Refund.Roster.{friday:%m%d%Y}.csv", LINE_COLUMNS)
    roster_exceptions(refunds).where(HELD_BACK).write.parquet(f"{root}/held_back")
    return lines


def refund_roster_delivery(
    spark: SparkSession, folder: str, as_of: _dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Write the servicer's roster file and the refunds held back from it; return the roster's lines."""
    return deliver_roster(read_table(spark, folder, REFUNDS), root or new_run_path(spark, "refund_roster"), as_of)


REFUND_ROSTER_DELIVERY_SQL = """
WITH r AS (SELECT * FROM refund_records QUALIFY row_number() OVER (PARTITION BY reference_id) = 1),
s AS (SELECT * FROM r WHERE withdrawal_date IS NOT NULL
        AND (coalesce(write_off, 0) <> 0) = (coalesce(advice, 0) = 3)),
l AS (SELECT *, cashout AS amount, transaction_code AS code, 2 AS line_advice FROM s
      UNION ALL SELECT *, write_off, 1027, 3 FROM s WHERE advice = 3)
SELECT company_id, reference_id, school, ssn, sequence_no, disbursement_date, amount AS refund_cancel_amount,
       code AS transaction_code, institution_id, CAST(NULL AS VARCHAR) AS transmittal_notice, line_advice AS advice,
       withdrawal_date AS separation_date
FROM l
"""
