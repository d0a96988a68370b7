from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from balcao.sources.warehouse import Table
from balcao.streaming.landing import LandingZone
from tests.support.shop import write_export_file


@pytest.fixture
def landing(tmp_path_factory):
    """Return an empty landing zone that reads one file per micro-batch."""
    return LandingZone(str(tmp_path_factory.mktemp("landing")), bytes_per_batch=1)


@pytest.fixture
def land(spark, landing):
    """Return a function that writes export rows to a new file in the landing zone."""
    file_ids = count()
    return lambda export, rows: write_export_file(
        f"{landing.folder}/{next(file_ids)}", export, rows
    )


@pytest.fixture
def killed_after_writing(monkeypatch):
    """Return a context manager that injects a mid-batch failure and expects the stream to fail.

    The failure is raised right after the named table is published, before the batch commits.
    """
    original_publish = Table.publish

    @contextmanager
    def fail_after_publish(table_name):
        def publish_then_fail(table, version):
            published_version = original_publish(table, version)
            if table.name == table_name:
                raise OSError("job killed")
            return published_version

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "publish", publish_then_fail)
            yield

    return fail_after_publish
