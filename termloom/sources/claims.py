"""Exclusive write locks on output directories.

Checking that a directory does not exist and then writing to it is a race condition between
concurrent jobs, e.g. when a scheduler retries a job that is still running. The lock is acquired
with a single create operation that succeeds for only one job: creating the directory on a local
disk, or a lock file inside it elsewhere. This is atomic on HDFS and on object stores with
conditional writes. On other stores, the lock file is re-read before and after every write, so the
job that lost the race fails and its output is rejected.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from termloom.errors import ConcurrentWriteError, OutputExistsError
from termloom.sources import storage
from termloom.sources.storage import CLAIMED, FINISHED, UNFINISHED

log = logging.getLogger(__name__)


class OutputLock:
    """Create and lock the directory ``path``, or raise without modifying existing output.

    Readers reject the directory until :meth:`finish` is called.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        self._holder = f"{spark.sparkContext.applicationId} {uuid.uuid4().hex}\n"
        marker = f"{path}/{CLAIMED}", self._holder.encode()
        if not (
            storage.create_folder(spark, path)
            and storage.create_file_if_absent(spark, *marker)
        ):
            raise OutputExistsError(f"output already exists: {path}")

    def confirm(self) -> None:
        """Raise if the directory has been moved or deleted since the lock was acquired."""
        if not self._is_held():
            raise ConcurrentWriteError(f"{self.path} was taken away from this job")

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Check the lock before and after a write that adds files to the directory.

        If the lock is lost during the write, some files may have landed in the new owner's
        directory. It is then permanently marked as unfinished, so readers never see mixed output.
        """
        self.confirm()
        try:
            yield
        finally:
            if not self._is_held() and storage.exists(self._spark, self.path):
                storage.create_file_if_absent(self._spark, f"{self.path}/{UNFINISHED}")

    def finish(self) -> None:
        """Write the completion marker that makes the output available to readers."""
        self.confirm()
        storage.write_small_file(self._spark, f"{self.path}/{FINISHED}")

    def _is_held(self) -> bool:
        marker = self._spark, f"{self.path}/{CLAIMED}"
        return (
            storage.exists(*marker) and storage.read_small_file(*marker) == self._holder
        )


def set_aside(spark: SparkSession, path: str) -> None:
    """Move an interrupted job's partial output at ``path`` to a sibling path that readers skip."""
    parent, name = posixpath.split(path.rstrip("/"))
    quarantine_path = posixpath.join(
        parent, f"_unfinished-{name}-{uuid.uuid4().hex[:8]}"
    )
    log.warning("%s was left half-written; keeping that as %s", path, quarantine_path)
    storage.rename(spark, path, quarantine_path)
