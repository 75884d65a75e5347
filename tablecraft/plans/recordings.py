"""Selecting, archiving and date-filing recordings of low-rated calls.

Inputs:

- ``call_records``: one row per call, with a rating that may arrive days later.
- ``recording_listing``: recordings found in two source folders (``source_rank`` 1 is the
  flat root, 2 the month folder); a name may appear in both.
- ``archive_listing``: what already sits in the archive's month folders, loose in the
  month folder (``folder`` NULL) or filed into day folders named ``MM_dd_yyyy``.

A run for an as-of date resumes the day after the month's newest day folder, selects
calls rated below 5 from there to the month end, plans the recordings whose names begin
with those call ids and are not yet archived, copies them, and files loose files into day
folders by the date in their names. Matching a name to ids is an equi-join on name
prefixes (see :mod:`tablecraft.operators.matching`), never a names-by-ids loop.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tablecraft.functions import (
    archive_month_folder,
    date_from_day_folder,
    date_from_name,
    day_folder,
    last_weekday,
    month_end,
    month_start,
    report_stamp,
    roster_stamp,
    source_month_folder,
)
from tablecraft.operators.matching import (
    exclude_existing,
    ids_without_match,
    lowest_rank_per_name,
    prefix_anti_join,
    prefix_hits,
    prefix_matches,
    union_by_priority,
)
from tablecraft.functions.dates import ENGLISH_MONTHS
from tablecraft.sources.file_ops import (
    COPIED,
    FAILED,
    MOVED,
    apply_once,
    copy_files,
    folder_listing,
    move_files,
    real_names,
)
from tablecraft.sources.tables import read_table

CALLS = "call_records"
LISTING = "recording_listing"
ARCHIVE = "archive_listing"
# Calls rated strictly below this are reviewed.
LOW_RATING = 5
# Only recordings with this ending (case-sensitive) are synced.
RECORDING_SUFFIX = ".wav"
# Default as-of date when none is given: a day inside the calls' span (November 2023 to February 2024).
DEFAULT_AS_OF = _dt.date(2024, 2, 20)


def _as_of_frame(spark: SparkSession, as_of: _dt.date) -> DataFrame:
    return spark.createDataFrame([(as_of,)], StructType([StructField("as_of", DateType(), False)]))


def period_labels(spark: SparkSession, as_of: _dt.date) -> DataFrame:
    """The dates and labels a run derives from its as-of date, as one row."""
    return _as_of_frame(spark, as_of).select(
        "as_of",
        report_stamp("as_of").alias("report_stamp"),
        last_weekday("as_of").alias("roster_date"),
        roster_stamp(last_weekday("as_of")).alias("roster_stamp"),
        month_start("as_of").alias("month_start"),
        month_end("as_of").alias("month_end"),
        source_month_folder("as_of").alias("source_month_folder"),
        archive_month_folder("as_of").alias("archive_month_folder"),
    )


def archive_label(as_of: _dt.date) -> str:
    """Archive month folder of a date, ``yyyy/M-MMMM yyyy`` with the English month name."""
    return f"{as_of.year}/{as_of.month}-{ENGLISH_MONTHS[as_of.month - 1]} {as_of.year}"


def resume_window(archive: DataFrame, as_of: _dt.date) -> DataFrame:
    """One row: as_of, month_folder, resume_date and month_end.

    resume_date is the day after the latest valid day folder under the month folder, or
    the first of the month when there is none. The month-folder filter is a literal, so
    it is pushed down to the scan.
    """
    label = archive_label(as_of)
    dated = archive.filter(F.col("month_folder") == F.lit(label)).select(
        date_from_day_folder("folder").alias("day")
    )
    last = dated.agg(F.max("day").alias("last_day"))
    day = F.lit(as_of).cast("date")
    return last.select(
        day.alias("as_of"),
        F.lit(label).alias("month_folder"),
        F.coalesce(F.date_add("last_day", 1), month_start(day)).alias("resume_date"),
        month_end(day).alias("month_end"),
    )


def recording_resume_date(spark: SparkSession, folder: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The day this month's sync resumes from, after the newest day folder in the archive."""
    return resume_window(read_table(spark, folder, ARCHIVE), as_of)


def _window_bounds(archive: DataFrame, as_of: _dt.date) -> Row:
    """The resume window as driver values: a single aggregated row."""
    return resume_window(archive, as_of).first()


def low_rated_calls(calls: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Calls rated below 5 (NULL ratings excluded) with call_date in [start, end]."""
    return calls.filter(
        (F.col("rating") < LOW_RATING) & F.col("call_date").between(F.lit(start), F.lit(end))
    ).select("call_id", "agent_id", "rating", "call_date")


def low_rated_calls_in_window(spark: SparkSession, folder: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Calls rated below 5 from the resume date to the month end."""
    bounds = _window_bounds(read_table(spark, folder, ARCHIVE), as_of)
    return low_rated_calls(read_table(spark, folder, CALLS), bounds["resume_date"], bounds["month_end"])


def call_matches(listing: DataFrame, calls: DataFrame) -> DataFrame:
    """(file_name, source_rank, call_id) for every listed recording and each call it begins with."""
    files = listing.select("file_name", "source_rank")
    return prefix_matches(files, calls.select("call_id"), "call_id", suffix=RECORDING_SUFFIX)


def recording_call_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed .wav recording with each call id its name begins with."""
    return call_matches(read_table(spark, folder, LISTING), read_table(spark, folder, CALLS))


def unmatched(listing: DataFrame, calls: DataFrame) -> DataFrame:
    """Listed recordings whose names begin with no known call id."""
    files = listing.select("file_name", "source_rank")
    return prefix_anti_join(files, calls.select("call_id"), "call_id", suffix=RECORDING_SUFFIX)


def unmatched_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Listed .wav recordings whose names begin with no known call id."""
    return unmatched(read_table(spark, folder, LISTING), read_table(spark, folder, CALLS))


def listing_by_priority(listing: DataFrame) -> DataFrame:
    """One row per name from its lowest source rank, with the number of listings."""
    return union_by_priority([listing.select("file_name", "source_rank", "size_bytes", "modified_at")], "file_name")


def recording_listing_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """One row per recording name from its first source, with the number of listings."""
    return listing_by_priority(read_table(spark, folder, LISTING))


def not_archived(listing: DataFrame, archive: DataFrame) -> DataFrame:
    """Listed names absent from every archive folder, with their lowest source rank."""
    return lowest_rank_per_name(exclude_existing(listing.select("file_name", "source_rank"), archive))


def unarchived_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Listed recording names absent from every archive folder."""
    return not_archived(read_table(spark, folder, LISTING), read_table(spark, folder, ARCHIVE))


def file_dates(listing: DataFrame) -> DataFrame:
    """Date embedded in each listed name, its day folder and its archive month folder."""
    dated = listing.select("file_name", "source_rank", date_from_name("file_name").alias("file_date"))
    return dated.select(
        "file_name",
        "source_rank",
        "file_date",
        day_folder("file_date").alias("day_folder"),
        archive_month_folder("file_date").alias("month_folder"),
    )


def recording_file_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date in each listed recording name, with its day and month folders."""
    return file_dates(read_table(spark, folder, LISTING))


def filing_plan(archive: DataFrame, as_of: _dt.date) -> DataFrame:
    """Loose files of the as-of month folder, with the day folder each one moves into."""
    loose = archive.filter(
        (F.col("month_folder") == F.lit(archive_label(as_of)))
        & F.col("folder").isNull()
        & F.col("file_name").isNotNull()
    ).select("file_name", date_from_name("file_name").alias("file_date"))
    return loose.select(
        "file_name",
        "file_date",
        day_folder("file_date").alias("dest_folder"),
        F.when(F.col("file_date").isNotNull(), F.lit("move")).otherwise(F.lit("stay")).alias("action"),
    )


def recording_filing_plan(spark: SparkSession, folder: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Loose files of the month folder and the day folder each moves into."""
    return filing_plan(read_table(spark, folder, ARCHIVE), as_of)


def sync_plan(
    calls: DataFrame, listing: DataFrame, archive: DataFrame, as_of: _dt.date, since: _dt.date | None = None
) -> DataFrame:
    """Recordings of low-rated calls in the resume window still to copy into the archive.

    ``since`` replaces the date from which calls count.

    One row per qualifying name with its lowest source rank, minus names anywhere under
    the month folder, with the destination ``<month>/<MM_dd_yyyy>/<name>`` (or
    ``<month>/<name>`` when the name holds no valid date). No qualifying calls: no rows.
    """
    bounds = _window_bounds(archive, as_of)
    label = bounds["month_folder"]
    ids = low_rated_calls(calls, since or bounds["resume_date"], bounds["month_end"]).select("call_id")
    # A name starting with several low-rated call ids appears once per id; the lowest
    # rank per name collapses those repeats in the same grouping.
    qualifying = prefix_hits(listing.select("file_name", "source_rank"), ids, "call_id", suffix=RECORDING_SUFFIX)
    per_name = lowest_rank_per_name(qualifying)
    in_month = archive.filter(F.col("month_folder") == F.lit(label))
    todo = exclude_existing(per_name, in_month)
    dated = todo.withColumn("file_date", date_from_name("file_name"))
    return dated.select(
        "file_name",
        "source_rank",
        "file_date",
        F.concat_ws("/", F.lit(label), day_folder("file_date"), F.col("file_name")).alias("dest_path"),
    )


def recording_sync_plan(spark: SparkSession, folder: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recordings of low-rated calls to copy this month, their source and dated destination."""
    return sync_plan(
        read_table(spark, folder, CALLS), read_table(spark, folder, LISTING), read_table(spark, folder, ARCHIVE), as_of
    )


def day_folder_summary(archive: DataFrame) -> DataFrame:
    """Files and bytes per (month folder, folder), with the date a day folder stands for."""
    grouped = archive.groupBy("month_folder", "folder").agg(
        F.count("file_name").alias("n_files"), F.sum("size_bytes").alias("total_bytes")
    )
    return grouped.select(
        "month_folder",
        "folder",
        date_from_day_folder("folder").alias("folder_date"),
        "n_files",
        F.col("total_bytes").cast("bigint"),
    )


def archive_day_folder_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes per archive folder, with the date each day folder stands for."""
    return day_folder_summary(read_table(spark, folder, ARCHIVE))


def rating_summary(calls: DataFrame, by: str) -> DataFrame:
    """Per value of ``by`` (NULL its own group): calls, rated calls, low-rated calls, rating mix."""
    out = calls.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count("rating").alias("n_rated"),
        F.count_if(F.col("rating") < LOW_RATING).alias("n_low_rated"),
        F.avg("rating").alias("avg_rating"),
    )
    return out.withColumn("low_rated_percent", F.try_divide(F.col("n_low_rated") * 100.0, F.col("n_rated")))


def rating_by_queue(calls: DataFrame) -> DataFrame:
    """Per queue (NULL is its own group): calls, rated calls, low-rated calls and the rating mix."""
    return rating_summary(calls, "queue")


def call_rating_by_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, rated and low-rated calls and the rating mix per queue."""
    return rating_by_queue(read_table(spark, folder, CALLS))


def call_rating_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, rated and low-rated calls and the rating mix per agent."""
    return rating_summary(read_table(spark, folder, CALLS), "agent_id")


def calls_without_recording(calls: DataFrame, listing: DataFrame) -> DataFrame:
    """Low-rated calls (any date) that no listed recording name begins with."""
    low = calls.filter(F.col("rating") < LOW_RATING).select("call_id", "agent_id", "rating", "call_date")
    return ids_without_match(low, listing, "call_id", suffix=RECORDING_SUFFIX)


def low_rated_calls_without_recording(spark: SparkSession, folder: str) -> DataFrame:
    """Low-rated calls that no listed recording name begins with."""
    return calls_without_recording(read_table(spark, folder, CALLS), read_table(spark, folder, LISTING))


def sync_audit(calls: DataFrame, listing: DataFrame, archive: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per call day of the as-of month: low-rated calls, and how many have a recording.

    n_with_recording counts calls whose id begins at least one listed .wav name,
    n_archived those with such a name anywhere under the month's archive folder, and
    n_without_recording the rest. Days without low-rated calls do not appear.
    """
    start = as_of.replace(day=1)
    end = (start.replace(day=28) + _dt.timedelta(days=4)).replace(day=1) - _dt.timedelta(days=1)
    low = low_rated_calls(calls, start, end).select("call_id", "call_date")
    matches = call_matches(listing, low).select("call_id", "file_name")
    archived_names = (
        archive.filter((F.col("month_folder") == F.lit(archive_label(as_of))) & F.col("file_name").isNotNull())
        .select("file_name")
        .distinct()
        .withColumn("__archived", F.lit(True))
    )
    per_call = (
        matches.join(archived_names, "file_name", "left")
        .groupBy("call_id")
        .agg(F.max(F.coalesce("__archived", F.lit(False))).alias("__any_archived"))
    )
    flagged = low.join(per_call, "call_id", "left")
    return flagged.groupBy("call_date").agg(
        F.count(F.lit(1)).alias("n_low_rated"),
        F.count("__any_archived").alias("n_with_recording"),
        F.count_if(F.col("__any_archived")).alias("n_archived"),
        F.count_if(F.col("__any_archived").isNull()).alias("n_without_recording"),
    )


def recording_sync_audit(spark: SparkSession, folder: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per day of the month: low-rated calls, those with a listed recording, archived, and without one."""
    return sync_audit(
        read_table(spark, folder, CALLS), read_table(spark, folder, LISTING), read_table(spark, folder, ARCHIVE), as_of
    )


def agent_coverage(calls: DataFrame, listing: DataFrame, archive: DataFrame) -> DataFrame:
    """Per agent and month: low-rated calls, and how many of their recordings are archived.

    A call's recordings are all names, listed or archived, that end in .wav and begin with its
    id. Names that several of an agent's calls share count once.
    """
    month = F.trunc("call_date", "month").alias("month")
    low = calls.where(F.col("rating") < LOW_RATING).select("call_id", "agent_id", month)
    listed = listing.select("file_name", F.lit(0).alias("archived"))
    names = listed.unionByName(archive.select("file_name", F.lit(1).alias("archived")))
    names = names.groupBy("file_name").agg(F.max("archived").alias("archived"))
    found = prefix_matches(names, low.select("call_id").distinct(), "call_id", suffix=RECORDING_SUFFIX)
    found = found.select("call_id", "file_name", "archived")
    matched = low.join(found, "call_id")
    keys = ["agent_id", "month"]
    per_call = found.groupBy("call_id").agg(F.max("archived").alias("archived"))
    by_call = low.join(per_call, "call_id", "left").groupBy(*keys).agg(
        F.count("*").alias("low_rated_calls"),
        F.count("archived").alias("recorded_calls"),
        F.count_if(F.col("archived") == 1).alias("archived_calls"),
    )
    by_name = matched.select(*keys, "file_name", "archived").distinct().groupBy(*keys).agg(
        F.count("*").alias("recordings"), F.sum("archived").alias("archived_recordings")
    )
    pairs = by_name.select(F.col("agent_id").alias("a"), F.col("month").alias("m"), "recordings", "archived_recordings")
    same = by_call["agent_id"].eqNullSafe(pairs["a"]) & by_call["month"].eqNullSafe(pairs["m"])
    return by_call.join(pairs, same, "left").select(
        *by_call.columns,
        F.coalesce("recordings", F.lit(0)).alias("recordings"),
        F.coalesce("archived_recordings", F.lit(0)).alias("archived_recordings"),
    )


def agent_recording_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Low-rated calls per agent and month, and how many of their recordings reached the archive."""
    return agent_coverage(
        read_table(spark, folder, CALLS), read_table(spark, folder, LISTING), read_table(spark, folder, ARCHIVE)
    )


AGENT_RECORDING_COVERAGE_SQL = """
WITH low AS (SELECT call_id, agent_id, CAST(date_trunc('month', call_date) AS DATE) AS month
             FROM call_records WHERE rating < 5),
n AS (SELECT file_name, max(archived) AS archived FROM (
        SELECT file_name, 0 AS archived FROM recording_listing UNION ALL SELECT file_name, 1 FROM archive_listing)
      WHERE suffix(file_name, '.wav') GROUP BY file_name),
m AS (SELECT DISTINCT c.call_id, n.file_name, n.archived
      FROM (SELECT DISTINCT call_id FROM low) c JOIN n ON starts_with(n.file_name, CAST(c.call_id AS VARCHAR))),
c AS (SELECT call_id, max(archived) AS archived FROM m GROUP BY call_id),
a AS (SELECT agent_id, month, count(*) AS low_rated_calls, count(c.archived) AS recorded_calls,
             count(*) FILTER (WHERE c.archived = 1) AS archived_calls
      FROM low LEFT JOIN c ON low.call_id = c.call_id GROUP BY agent_id, month),
b AS (SELECT agent_id, month, count(*) AS recordings, CAST(sum(archived) AS BIGINT) AS archived_recordings
      FROM (SELECT DISTINCT agent_id, month, file_name, archived FROM low JOIN m ON low.call_id = m.call_id)
      GROUP BY agent_id, month)
SELECT a.*, coalesce(b.recordings, 0) AS recordings, coalesce(b.archived_recordings, 0) AS archived_recordings
FROM a LEFT JOIN b ON a.agent_id IS NOT DISTINCT FROM b.agent_id AND a.month IS NOT DISTINCT FROM b.month
"""


def catch_up_plan(calls: DataFrame, listing: DataFrame, archive: DataFrame) -> DataFrame:
    """Recordings of low-rated calls of any month that no archive folder holds, and where they go.

    A sync looks at one month and moves on once a day is filed, so it misses recordings whose
    call was rated later. A name that begins with several ids belongs to the longest of them.
    """
    low = calls.where(F.col("rating") < LOW_RATING).select("call_id", "call_date", "rated_at")
    names = listing.groupBy("file_name").agg(F.min("source_rank").alias("source_rank"))
    missing = names.join(archive.select("file_name").distinct(), "file_name", "left_anti")
    found = prefix_matches(missing, low.select("call_id").distinct(), "call_id", suffix=RECORDING_SUFFIX)
    longest = F.max(F.struct(F.length(F.col("call_id").cast("string")), "call_id"))["call_id"].alias("call_id")
    owned = found.groupBy("file_name", "source_rank").agg(longest)
    place = [archive_month_folder("call_date"), day_folder(date_from_name("file_name")), F.col("file_name")]
    return owned.join(low, "call_id").select(
        "file_name", "source_rank", "call_id", "call_date", "rated_at", F.concat_ws("/", *place).alias("dest_path")
    )


def archive_faults(archive: DataFrame, listing: DataFrame) -> DataFrame:
    """Archived files that are smaller than their source, filed under another date, or kept twice.

    A sync skips names that the archive has, so it never mends these. The source is the listed
    file of the same name with the lowest rank, if there is one. Loose files of the right month
    are still to be filed, which is no fault.
    """
    place = ["month_folder", "folder", "file_name"]
    files = archive.where(F.col("file_name").isNotNull()).groupBy(*place).agg(F.max("size_bytes").alias("size_bytes"))
    places = files.groupBy("file_name").agg(F.count("*").alias("n_places"))
    source = F.min(F.struct("source_rank", "size_bytes"))["size_bytes"].alias("source_bytes")
    names = places.join(listing.groupBy("file_name").agg(source), "file_name", "left")
    dated = date_from_name("file_name")
    elsewhere = ~F.col("month_folder").eqNullSafe(archive_month_folder(dated)) | (F.col("folder") != day_folder(dated))
    smaller = F.col("size_bytes").isNull() | (F.col("size_bytes") < F.col("source_bytes"))
    flagged = files.join(names, "file_name").select(
        *place, "size_bytes", "source_bytes",
        (F.col("source_bytes").isNotNull() & smaller).alias("incomplete"),
        (dated.isNotNull() & F.coalesce(elsewhere, F.lit(False))).alias("misfiled"),
        (F.col("n_places") > 1).alias("kept_twice"),
    )
    return flagged.where("incomplete OR misfiled OR kept_twice")


def archive_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archived recordings that are incomplete, misfiled or kept twice, which no sync repairs."""
    return archive_faults(read_table(spark, folder, ARCHIVE), read_table(spark, folder, LISTING))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB). Name dates: the first match of the pattern, read as month, day
# and year, kept only when it is a real calendar date with a year from 1.

_NAME_DATE_SQL = """
CASE WHEN regexp_matches({c}, '([0-9]{{1,2}})_([0-9]{{1,2}})_([0-9]{{4}})')
     THEN try_cast(
       CASE WHEN CAST(regexp_extract({c}, '([0-9]{{1,2}})_([0-9]{{1,2}})_([0-9]{{4}})', 3) AS INTEGER) >= 1
       THEN lpad(regexp_extract({c}, '([0-9]{{1,2}})_([0-9]{{1,2}})_([0-9]{{4}})', 3), 4, '0') || '-' ||
            lpad(regexp_extract({c}, '([0-9]{{1,2}})_([0-9]{{1,2}})_([0-9]{{4}})', 1), 2, '0') || '-' ||
            lpad(regexp_extract({c}, '([0-9]{{1,2}})_([0-9]{{1,2}})_([0-9]{{4}})', 2), 2, '0') END AS DATE) END
"""

_FOLDER_DATE_SQL = """
CASE WHEN regexp_full_match({c}, '[0-9]{{2}}_[0-9]{{2}}_[0-9]{{4}}') AND CAST(substr({c}, 7, 4) AS INTEGER) >= 1
     THEN try_cast(substr({c}, 7, 4) || '-' || substr({c}, 1, 2) || '-' || substr({c}, 4, 2) AS DATE) END
"""


def _name_date_sql(c: str) -> str:
    return _NAME_DATE_SQL.format(c=c)


def _folder_date_sql(c: str) -> str:
    return _FOLDER_DATE_SQL.format(c=c)


_LABEL = archive_label(DEFAULT_AS_OF)

RECORDING_RESUME_DATE_SQL = f"""
SELECT DATE '{DEFAULT_AS_OF}' AS as_of, '{_LABEL}' AS month_folder,
       coalesce(CAST(max({_folder_date_sql('folder')}) + INTERVAL 1 DAY AS DATE),
                CAST(date_trunc('month', DATE '{DEFAULT_AS_OF}') AS DATE)) AS resume_date,
       last_day(DATE '{DEFAULT_AS_OF}') AS month_end
FROM archive_listing WHERE month_folder = '{_LABEL}'
"""

_WINDOW_SQL = f"WITH w AS ({RECORDING_RESUME_DATE_SQL})"

LOW_RATED_CALLS_IN_WINDOW_SQL = f"""
{_WINDOW_SQL}
SELECT call_id, agent_id, rating, call_date FROM call_records
WHERE rating < 5 AND call_date BETWEEN (SELECT resume_date FROM w) AND (SELECT month_end FROM w)
"""

RECORDING_CALL_MATCHES_SQL = """
SELECT l.file_name, l.source_rank, c.call_id
FROM recording_listing l JOIN call_records c ON starts_with(l.file_name, CAST(c.call_id AS VARCHAR))
WHERE suffix(l.file_name, '.wav')
"""

UNMATCHED_RECORDINGS_SQL = """
SELECT l.file_name, l.source_rank FROM recording_listing l
WHERE suffix(l.file_name, '.wav') AND NOT EXISTS (
  SELECT 1 FROM call_records c WHERE starts_with(l.file_name, CAST(c.call_id AS VARCHAR)))
"""

RECORDING_LISTING_BY_PRIORITY_SQL = """
SELECT file_name, arg_min(source_rank, source_rank) AS source_rank, arg_min(size_bytes, source_rank) AS size_bytes,
       arg_min(modified_at, source_rank) AS modified_at, count(*) AS n_sources
FROM recording_listing GROUP BY file_name
"""

UNARCHIVED_RECORDINGS_SQL = """
SELECT file_name, min(source_rank) AS source_rank FROM recording_listing
WHERE file_name NOT IN (SELECT file_name FROM archive_listing WHERE file_name IS NOT NULL)
GROUP BY file_name
"""

RECORDING_FILE_DATES_SQL = f"""
WITH d AS (SELECT file_name, source_rank, {_name_date_sql('file_name')} AS file_date FROM recording_listing)
SELECT file_name, source_rank, file_date, strftime(file_date, '%m_%d_%Y') AS day_folder,
       CAST(year(file_date) AS VARCHAR) || '/' || CAST(month(file_date) AS VARCHAR) || '-' ||
       strftime(file_date, '%B') || ' ' || CAST(year(file_date) AS VARCHAR) AS month_folder
FROM d
"""

CATCH_UP_PLAN_SQL = f"""
WITH n AS (SELECT file_name, min(source_rank) AS source_rank, {_name_date_sql('file_name')} AS file_date
           FROM recording_listing WHERE suffix(file_name, '.wav')
             AND file_name NOT IN (SELECT file_name FROM archive_listing WHERE file_name IS NOT NULL)
           GROUP BY ALL)
SELECT n.file_name, n.source_rank, c.call_id, c.call_date, c.rated_at,
       year(c.call_date) || '/' || month(c.call_date) || '-' || strftime(c.call_date, '%B') || ' ' || year(c.call_date)
         || '/' || coalesce(strftime(n.file_date, '%m_%d_%Y') || '/', '') || n.file_name AS dest_path
FROM n JOIN call_records c ON c.rating < 5 AND starts_with(n.file_name, CAST(c.call_id AS VARCHAR))
QUALIFY row_number() OVER (PARTITION BY n.file_name ORDER BY length(CAST(c.call_id AS VARCHAR)) DESC) = 1
"""

ARCHIVE_INTEGRITY_REPORT_SQL = f"""
WITH f AS (SELECT month_folder, folder, file_name, max(size_bytes) AS size_bytes,
                  {_name_date_sql('file_name')} AS file_date
           FROM archive_listing WHERE file_name IS NOT NULL GROUP BY ALL),
s AS (SELECT file_name, size_bytes AS source_bytes FROM recording_listing
      QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY source_rank) = 1),
r AS (SELECT f.month_folder, f.folder, f.file_name, f.size_bytes, s.source_bytes,
             s.source_bytes IS NOT NULL AND coalesce(f.size_bytes < s.source_bytes, true) AS incomplete,
             f.file_date IS NOT NULL AND (
               f.month_folder <> year(f.file_date) || '/' || month(f.file_date) || '-' ||
                                 strftime(f.file_date, '%B') || ' ' || year(f.file_date)
               OR coalesce(f.folder <> strftime(f.file_date, '%m_%d_%Y'), false)) AS misfiled,
             count(*) OVER (PARTITION BY f.file_name) > 1 AS kept_twice
      FROM f LEFT JOIN s ON f.file_name = s.file_name)
SELECT * FROM r WHERE incomplete OR misfiled OR kept_twice
"""

RECORDING_FILING_PLAN_SQL = f"""
WITH d AS (SELECT file_name, {_name_date_sql('file_name')} AS file_date FROM archive_listing
           WHERE month_folder = '{_LABEL}' AND folder IS NULL AND file_name IS NOT NULL)
SELECT file_name, file_date, strftime(file_date, '%m_%d_%Y') AS dest_folder,
       CASE WHEN file_date IS NOT NULL THEN 'move' ELSE 'stay' END AS action
FROM d
"""

RECORDING_SYNC_PLAN_SQL = f"""
{_WINDOW_SQL},
ids AS (SELECT call_id FROM call_records
        WHERE rating < 5 AND call_date BETWEEN (SELECT resume_date FROM w) AND (SELECT month_end FROM w)),
q AS (SELECT l.file_name, min(l.source_rank) AS source_rank FROM recording_listing l
      WHERE suffix(l.file_name, '.wav')
        AND EXISTS (SELECT 1 FROM ids WHERE starts_with(l.file_name, CAST(ids.call_id AS VARCHAR)))
      GROUP BY l.file_name),
t AS (SELECT * FROM q WHERE file_name NOT IN (
        SELECT file_name FROM archive_listing WHERE month_folder = '{_LABEL}' AND file_name IS NOT NULL)),
d AS (SELECT *, {_name_date_sql('file_name')} AS file_date FROM t)
SELECT file_name, source_rank, file_date,
       '{_LABEL}' || '/' || coalesce(strftime(file_date, '%m_%d_%Y') || '/', '') || file_name AS dest_path
FROM d
"""

CALL_RATING_BY_QUEUE_SQL = """
SELECT queue, count(*) AS n_calls, count(rating) AS n_rated, count(*) FILTER (WHERE rating < 5) AS n_low_rated,
       avg(rating) AS avg_rating,
       CAST(count(*) FILTER (WHERE rating < 5) AS DOUBLE) * 100 / nullif(count(rating), 0) AS low_rated_percent
FROM call_records GROUP BY queue
"""

CALL_RATING_BY_AGENT_SQL = """
SELECT agent_id, count(*) AS n_calls, count(rating) AS n_rated, count(*) FILTER (WHERE rating < 5) AS n_low_rated,
       avg(rating) AS avg_rating,
       CAST(count(*) FILTER (WHERE rating < 5) AS DOUBLE) * 100 / nullif(count(rating), 0) AS low_rated_percent
FROM call_records GROUP BY agent_id
"""

LOW_RATED_CALLS_WITHOUT_RECORDING_SQL = """
SELECT call_id, agent_id, rating, call_date FROM call_records c
WHERE rating < 5 AND NOT EXISTS (
  SELECT 1 FROM recording_listing l
  WHERE suffix(l.file_name, '.wav') AND starts_with(l.file_name, CAST(c.call_id AS VARCHAR)))
"""

RECORDING_SYNC_AUDIT_SQL = f"""
WITH low AS (
  SELECT call_id, call_date FROM call_records
  WHERE rating < 5 AND call_date BETWEEN DATE '{DEFAULT_AS_OF.replace(day=1)}' AND last_day(DATE '{DEFAULT_AS_OF}')),
m AS (
  SELECT low.call_id, l.file_name FROM low JOIN recording_listing l
    ON suffix(l.file_name, '.wav') AND starts_with(l.file_name, CAST(low.call_id AS VARCHAR))),
a AS (SELECT DISTINCT file_name FROM archive_listing WHERE month_folder = '{_LABEL}' AND file_name IS NOT NULL),
c AS (
  SELECT m.call_id, bool_or(a.file_name IS NOT NULL) AS any_archived
  FROM m LEFT JOIN a ON m.file_name = a.file_name GROUP BY m.call_id)
SELECT low.call_date, count(*) AS n_low_rated, count(c.any_archived) AS n_with_recording,
       count(*) FILTER (WHERE c.any_archived) AS n_archived,
       count(*) FILTER (WHERE c.any_archived IS NULL) AS n_without_recording
FROM low LEFT JOIN c ON low.call_id = c.call_id GROUP BY low.call_date
"""

ARCHIVE_DAY_FOLDER_SUMMARY_SQL = f"""
SELECT month_folder, folder, {_folder_date_sql('folder')} AS folder_date, count(file_name) AS n_files,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM archive_listing GROUP BY month_folder, folder
"""


# ---------------------------------------------------------------------------------------
# Applying the plans to real folders


def archive_listing_of(
    spark: SparkSession, archive_root: str, as_of: _dt.date, names: DataFrame | None = None
) -> DataFrame:
    """What the archive's month folder holds now, in the shape of ``archive_listing``.

    Files directly in the month folder have a NULL folder; files one level down carry
    their day folder's name, and an empty day folder gives a row with a NULL file name.
    Read from the file system, so it reflects earlier runs. ``names`` is given if files are
    kept under digests of their names (see :mod:`tablecraft.sources.file_ops`).
    """
    label = archive_label(as_of)
    month_root = f"{archive_root.rstrip('/')}/{label}"
    listed = folder_listing(spark, [month_root]).select(
        F.lit(label).alias("month_folder"), "folder", "file_name", "size_bytes"
    )
    return listed if names is None else real_names(listed, names)


SYNC_STATUSES = "step string, folder string, file_name string, status string"


def sync_day(
    calls: DataFrame,
    listing: DataFrame,
    source_roots: dict[int, str],
    archive_root: str,
    status_root: str,
    as_of: _dt.date,
    since: _dt.date | None = None,
    names: DataFrame | None = None,
) -> DataFrame:
    """One daily run: copy what is planned for ``as_of``, then file loose files by date.

    Only a window without any low-rated call ends the run early. The plan is written before
    it is applied, to a folder of this run under ``status_root``, and so are the outcomes,
    which are returned: step ('copy' or 'file'), folder (NULL for the month folder itself),
    file_name and status. A copy that fails leaves no trace in the archive, so a later run
    plans it again.
    """
    spark = calls.sparkSession
    run = f"{status_root.rstrip('/')}/{as_of.isoformat()}-{uuid.uuid4().hex}"
    archive = archive_listing_of(spark, archive_root, as_of, names)
    bounds = _window_bounds(archive, as_of)
    if low_rated_calls(calls, since or bounds["resume_date"], bounds["month_end"]).isEmpty():
        return spark.createDataFrame([], SYNC_STATUSES)
    hashed = names is not None
    sync_plan(calls, listing, archive, as_of, since).write.parquet(f"{run}/plan")
    copied = apply_once(copy_files(spark.read.parquet(f"{run}/plan"), source_roots, archive_root, hashed), f"{run}/copy")
    filing_plan(archive_listing_of(spark, archive_root, as_of, names), as_of).write.parquet(f"{run}/filing_plan")
    month_root = f"{archive_root.rstrip('/')}/{archive_label(as_of)}"
    moved = apply_once(move_files(spark.read.parquet(f"{run}/filing_plan"), month_root, hashed), f"{run}/filing")
    return copied.select(F.lit("copy").alias("step"), day_folder("file_date").alias("folder"), "file_name", "status").unionByName(
        moved.select(F.lit("file").alias("step"), F.col("dest_folder").alias("folder"), "file_name", "status")
    )


def sync_counts(statuses: DataFrame) -> dict[str, int]:
    """Recordings planned, copied, failed and moved in one run."""
    found = {(r["step"], r["status"]): r["count"] for r in statuses.groupBy("step", "status").count().collect()}
    return {
        "planned": sum(n for (step, _), n in found.items() if step == "copy"),
        "copied": found.get(("copy", COPIED), 0),
        "failed": found.get(("copy", FAILED), 0),
        "moved": found.get(("file", MOVED), 0),
    }


def month_folder_after(archive: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each file of the month folder after a run: folder, file_name and how it came there.

    ``archive`` lists the folder as it is now; action is 'copied', 'moved' or 'kept'.
    """
    done = statuses.where(F.col("status").isin(COPIED, MOVED))
    done = done.select(F.col("folder").alias("to"), F.col("file_name").alias("name"), F.col("status").alias("action"))
    files = archive.where("file_name IS NOT NULL").select("folder", "file_name").distinct()
    same = files["folder"].eqNullSafe(done["to"]) & (files["file_name"] == done["name"])
    return files.join(done, same, "left").select("folder", "file_name", F.coalesce("action", F.lit("kept")).alias("action"))


def backfill_month(
    calls: DataFrame,
    listing: DataFrame,
    source_roots: dict[int, str],
    archive_root: str,
    status_root: str,
    month: _dt.date,
    names: DataFrame | None = None,
) -> DataFrame:
    """Sync all of ``month`` again and again until a run changes nothing.

    Calls count from the first of the month, whatever day folders the archive has, so
    recordings that earlier runs missed are copied as well. Returns one row per run: run_no,
    as_of and the numbers of recordings planned, copied, failed and moved; failures in the
    last run are recordings whose source could not be read.
    """
    first = month.replace(day=1)
    last = (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1) - _dt.timedelta(days=1)
    runs = []
    while not runs or runs[-1][3] or runs[-1][5]:
        statuses = sync_day(calls, listing, source_roots, archive_root, status_root, last, since=first, names=names)
        runs.append((len(runs) + 1, last, *sync_counts(statuses).values()))
    schema = "run_no int, as_of date, n_planned int, n_copied int, n_failed int, n_moved int"
    return calls.sparkSession.createDataFrame(runs, schema)
