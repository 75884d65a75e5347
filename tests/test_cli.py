import datetime as dt

from tablecraft.__main__ import JOBS, main


def test_every_job_takes_spark_and_a_folder_and_is_described():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "folder"], name
        assert inspect.getdoc(job), name


def test_run_writes_the_result(spark, sf0001, scratch):
    out = f"{scratch}/plan"
    assert main(["run", "recording_sync_plan", "--tables", sf0001, "--output", out, "--as-of", "2024-02-20"]) == 0
    from tablecraft.plans import recordings

    expected = recordings.recording_sync_plan(spark, sf0001, as_of=dt.date(2024, 2, 20))
    assert spark.read.parquet(out).exceptAll(expected).count() == 0


def test_job_that_writes_its_result_writes_it_once_to_the_output(spark, sf0001, scratch):
    out = f"{scratch}/coverage"
    assert main(["run", "vaccination_coverage", "--tables", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
