"""Tables whose parts become valid together, also when a job stops halfway."""

from pathlib import Path

import pytest
from tablecraft.sources import versions


class Stopped(Exception):
    pass


def test_a_version_whose_file_was_not_finished_is_not_read(spark, scratch):
    versions.publish(spark, scratch, versions.Version(), {"a=1": "write=x"})
    (Path(scratch) / "versions" / ".unfinished.json").write_text('{"parts"')
    assert versions.current(spark, scratch).parts == {"a=1": "write=x"}


def test_two_writers_cannot_publish_the_same_version(spark, scratch):
    before = versions.current(spark, scratch)
    versions.publish(spark, scratch, before, {})
    with pytest.raises(RuntimeError, match="another job"):
        versions.publish(spark, scratch, before, {})
