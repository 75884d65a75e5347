import datetime as dt
from decimal import Decimal

from tablecraft.plans import epidemic, property_sales, recordings, refunds
from tablecraft.sources.sinks import read_csv_dataset
from tablecraft.sources.tables import read_table

REFUND_SCHEMA = (
    "company_id long, reference_id string, school string, school_refund decimal(18,2), refund_pct double, "
    "risk_share decimal(18,2), fee_refund decimal(18,2), write_off decimal(18,2), cashout decimal(18,2), "
    "total_refund decimal(18,2), effective_date date, withdrawal_date date, incomplete_reason string, ssn string, "
    "sequence_no int, disbursement_date date, transaction_code int, institution_id string, advice int"
)


def refund_row(company, advice, write_off="5.00", fee="1.00", reason=None):
    # Made-up refund for the test; the SSN is a placeholder, not a real number.
    return (
        company, f"R-{company}", "School A", Decimal("100.00"), 0.5, Decimal("5.00"),
        None if fee is None else Decimal(fee), Decimal(write_off), Decimal("90.00"), Decimal("106.00"),
        dt.date(2024, 1, 2), dt.date(2024, 1, 1), reason, "000-00-0001", 1, dt.date(2024, 1, 3), 1040,
        "I-1", advice,
    )


def test_advice_three_row_is_in_both_rosters(spark):
    df = spark.createDataFrame([refund_row(1, 3), refund_row(2, 2), refund_row(3, None)], REFUND_SCHEMA)
    cash = refunds.cash_roster_of(df).collect()
    non_cash = refunds.non_cash_roster_of(df).collect()
    assert [r.advice for r in cash] == [2, 2, 2]
    assert [(r.reference_id, r.advice, r.transaction_code) for r in non_cash] == [("R-1", 3, 1027)]
    assert refunds.cash_roster_of(df).columns == [
        "reference_id", "school", "ssn", "sequence_no", "disbursement_date", "cashout", "transaction_code",
        "institution_id", "transmittal_notice", "advice", "separation_date",
    ]
    assert refunds.non_cash_roster_of(df).columns == [
        "company_id", "reference_id", "school", "ssn", "sequence_no", "disbursement_date", "refund_cancel_amount",
        "transaction_code", "institution_id", "transmittal_notice", "advice", "separation_date",
    ]


def test_backup_totals_row_is_last_and_exact(spark):
    rows = [refund_row(i, 2, fee=None if i % 2 else "0.10") for i in range(1, 41)]
    df = spark.createDataFrame(rows, REFUND_SCHEMA).repartition(4)
    out = refunds.backup_dataset(df).collect()
    assert len(out) == 41
    last = out[-1]
    assert last.company_id is None and all(r.company_id is not None for r in out[:-1])
    assert last.refund_from_school == Decimal("4000.00")
    assert last.fee_refund == Decimal("2.00")
    assert last.refund_percent is None and last.school is None


def test_backup_of_no_refunds_is_one_zero_row(spark):
    df = spark.createDataFrame([], REFUND_SCHEMA)
    out = refunds.backup_dataset(df).collect()
    assert len(out) == 1 and out[0].total_refund == Decimal("0.00") and out[0].company_id is None


def test_banners(spark):
    rows = sorted(tuple(r) for r in refunds.report_banners(spark, dt.date(2024, 2, 20)).collect())
    assert rows == [
        ("Cash", 1, "File Naming Convention: company.Refund.Roster.02162024.csv"),
        ("Cash", 2, "File Format: CSV"),
        ("Cash", 3, "Cancellation (1045)/Refund (1040)"),
        ("Non_Cash", 1, "File Naming Convention: company.Refund.Roster.02162024.csv"),
        ("Non_Cash", 2, "File Format: CSV"),
        ("Non_Cash", 3, "Non Cash Cancellation - 1027"),
    ]


def test_export_keeps_labels_and_spaces(spark, scratch):
    # Made-up refunds; one reason carries padding spaces that the export must keep.
    df = spark.createDataFrame([refund_row(1, 3, reason="  padded  "), refund_row(2, 2)], REFUND_SCHEMA)
    counts = {r.dataset: (r.report_name, r.row_count, r.column_count) for r in refunds.export_report(df, scratch, dt.date(2024, 2, 20)).collect()}
    assert counts == {
        "Backup": ("2024.02.20 refunds", 3, 13),
        "Cash": ("2024.02.20 refunds", 2, 11),
        "Non_Cash": ("2024.02.20 refunds", 1, 12),
    }
    base = f"{scratch}/2024.02.20 refunds"
    backup = read_csv_dataset(spark, f"{base}/Backup")
    assert backup.columns[:5] == ["company ID", "GDS Reference ID", "School", "Refund from school", "Refund %"]
    assert "servicer Cashout - Without  O Fee" in backup.columns
    assert "  padded  " in [r["refund_incomplete_reason"] for r in backup.collect()]
    cash = read_csv_dataset(spark, f"{base}/Cash")
    assert cash.columns[-3:] == ["Transmittal Notice", "Advice", "Seperation Date"]
    assert read_csv_dataset(spark, f"{base}/banners").count() == 6


def test_period_labels_example(spark):
    row = recordings.period_labels(spark, dt.date(2024, 2, 20)).first()
    assert tuple(row) == (
        dt.date(2024, 2, 20), "2024.02.20", dt.date(2024, 2, 16), "02162024", dt.date(2024, 2, 1),
        dt.date(2024, 2, 29), "2024/2- February 2024", "2024/2-February 2024",
    )
    december = recordings.period_labels(spark, dt.date(2023, 12, 31)).first()
    assert december.month_end == dt.date(2023, 12, 31) and december.roster_date == dt.date(2023, 12, 29)


def test_ordered_reports_are_ordered(spark, sf001):
    rows = epidemic.case_fatality_by_day(spark, sf001).collect()
    keys = [(r.location, r.date) for r in rows]
    assert keys == sorted(keys)
    ranked = [r.total_death_count for r in epidemic.death_count_by_country(spark, sf001).collect()]
    present = [v for v in ranked if v is not None]
    assert present == sorted(present, reverse=True) and ranked[: len(present)] == present
    counts = [r.n for r in property_sales.vacancy_flag_counts(spark, sf001).collect()]
    assert counts == sorted(counts)
    rolling = [(r.location, r.date) for r in epidemic.rolling_vaccinations(spark, sf001).collect()]
    assert rolling == sorted(rolling)


def test_cleaning_keeps_the_source_and_writes_a_new_table(spark, sf001, scratch):
    before = read_table(spark, sf001, "property_sales").count()
    out = property_sales.clean_property_sales(spark, sf001, output=f"{scratch}/clean")
    assert out.count() < before
    assert read_table(spark, sf001, "property_sales").count() == before
    assert set(out.columns).isdisjoint({"owner_address", "tax_district", "property_address", "sale_date"})


def test_cleaning_is_independent_of_partitioning(spark, sf001):
    sales = read_table(spark, sf001, "property_sales")
    a = sorted(map(tuple, property_sales.clean_sales(sales).collect()), key=lambda r: r[0])
    b = sorted(map(tuple, property_sales.clean_sales(sales.repartition(13)).collect()), key=lambda r: r[0])
    assert a == b


def test_staged_snapshot_is_not_recomputed_and_is_replaced(spark, sf001):
    first = epidemic.vaccination_coverage_staged(spark, sf001)
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan
    again = epidemic.vaccination_coverage_staged(spark, sf001)
    assert again.count() == first.count()


def test_published_view_is_stored_and_replaced(spark, sf001):
    rows = epidemic.vaccination_view_publish(spark, sf001)
    assert spark.catalog.tableExists(epidemic.PUBLISHED_VIEW)
    assert rows.count() == epidemic.rolling_vaccinations_of(
        read_table(spark, sf001, "outbreak_daily"), read_table(spark, sf001, "vaccination_daily")
    ).count()
    assert epidemic.vaccination_view_publish(spark, sf001).count() == rows.count()


def test_city_month_from_distinct_sales_equals_from_cleaned_register(spark, sf001):
    sales = read_table(spark, sf001, "property_sales")
    fast = property_sales.city_month_sales(property_sales.distinct_sales(sales))
    full = property_sales.city_month_sales(property_sales.clean_sales(sales))
    assert fast.exceptAll(full).count() == 0 and full.exceptAll(fast).count() == 0


def test_register_by_parcel_is_ordered_and_whole(spark, sf001):
    rows = property_sales.property_sales_by_parcel(spark, sf001).collect()
    keys = [(r.parcel_id or "", r.unique_id) for r in rows]
    assert keys == sorted(keys) and len(rows) == read_table(spark, sf001, "property_sales").count()


def test_reconciliation_matches_the_rosters(spark, sf001):
    refunds_df = read_table(spark, sf001, "refund_records")
    recon = {r.disbursement_date: r for r in refunds.roster_reconciliation(refunds_df).collect()}
    from pyspark.sql import functions as F

    cash = refunds.cash_roster_of(refunds_df).groupBy("disbursement_date").agg(F.sum(F.coalesce("cashout", F.lit(0))).alias("s"))
    non_cash = refunds.non_cash_roster_of(refunds_df).groupBy("disbursement_date").agg(
        F.sum(F.coalesce("refund_cancel_amount", F.lit(0))).alias("s"), F.count("*").alias("n")
    )
    for r in cash.collect():
        assert recon[r.disbursement_date].cash_roster_amount == r.s
    for r in non_cash.collect():
        assert (recon[r.disbursement_date].non_cash_roster_amount, recon[r.disbursement_date].n_non_cash_rows) == (r.s, r.n)


def test_view_is_published_beside_a_session_view_of_its_name(spark, sf001):
    published = epidemic.vaccination_view_publish(spark, sf001).count()
    spark.range(1).createOrReplaceTempView(epidemic.PUBLISHED_VIEW)
    try:
        assert epidemic.vaccination_view_publish(spark, sf001).count() == published > 1
        assert spark.table(epidemic.PUBLISHED_VIEW).count() == 1
    finally:
        spark.catalog.dropTempView(epidemic.PUBLISHED_VIEW)


def test_published_view_falls_back_to_a_session_view(spark, sf001, monkeypatch):
    from pyspark.errors import AnalysisException

    def refuse(*args, **kwargs):
        raise AnalysisException("tables at single files are not supported")

    monkeypatch.setattr(epidemic, "register_catalog_tables", refuse)
    rows = epidemic.vaccination_view_publish(spark, sf001)
    expected = epidemic.rolling_vaccinations_of(read_table(spark, sf001, "outbreak_daily"), read_table(spark, sf001, "vaccination_daily"))
    assert rows.exceptAll(expected).count() == 0 and expected.exceptAll(rows).count() == 0


def test_exported_values_with_line_breaks_and_quotes_stay_whole(spark, scratch):
    # Made-up reasons for the test.
    reasons = ['two\nlines', 'a "quoted" word', 'back\\slash', 'end\\', ' padded, ', 'a\r\nb']
    rows = [refund_row(i, 2, reason=reason) for i, reason in enumerate(reasons)]
    df = spark.createDataFrame(rows, REFUND_SCHEMA)
    counts = {r.dataset: r.row_count for r in refunds.export_report(df, scratch, dt.date(2024, 2, 20)).collect()}
    assert counts["Backup"] == len(rows) + 1
    backup = read_csv_dataset(spark, f"{scratch}/2024.02.20 refunds/Backup")
    column = refunds.EXPORT_LABELS["incomplete_reason"]
    found = {r[column] for r in backup.collect()}
    assert {r.replace("\r\n", "\n") for r in reasons} <= {(f or "").replace("\r\n", "\n") for f in found}


def test_every_refund_is_delivered_or_held_back_once(spark, sf001, scratch):
    rows = read_table(spark, sf001, "refund_records")
    lines = refunds.deliver_roster(rows.unionByName(rows), scratch, dt.date(2024, 2, 20))
    written = read_csv_dataset(spark, f"{scratch}/company.Refund.Roster.02162024.csv")
    assert written.columns == lines.columns and written.count() == lines.count() > 0
    delivered = {r.reference_id for r in written.collect()}
    held = {r.reference_id for r in spark.read.parquet(f"{scratch}/held_back").collect()}
    assert held and not delivered & held
    assert delivered | held == {r.reference_id for r in rows.select("reference_id").distinct().collect()}
