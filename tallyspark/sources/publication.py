"""One place where readers always find the latest complete report.

Every run writes into a folder of its own.  Only when all of it is there, the run is
published: an empty marker file, whose name says which folder is current, appears in one
step.  Readers take the newest marker, so they never see half a report or parts of two,
and an earlier report stays readable while others are written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Report:
    """A published report: its number in the order of publication, its label and its folder."""

    number: int
    label: str
    path: str


class Publication:
    """The reports published at ``place``, a folder in any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, place: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self.place = place.rstrip("/")
        self._markers = f"{self.place}/published"
        self._fs = self._path(self.place).getFileSystem(spark._jsc.hadoopConfiguration())

    def new_folder(self) -> str:
        """Where a new run writes its report."""
        return f"{self.place}/reports/{uuid.uuid4().hex}"

    def publish(self, folder: str, label: str) -> None:
        """Make the complete report in ``folder`` the current one; ``label`` has no '.' or '/'."""
        name, number = folder.rsplit("/", 1)[-1], 0
        self._fs.mkdirs(self._path(self._markers))
        # Another run may publish at the same time: then its number is taken, and the next one is tried.
        while True:
            current = self.current()
            number = max(number, current.number if current else 0) + 1
            claim = self._path(f"{self.place}/numbers/{number:012}")
            if self._fs.createNewFile(claim):
                break
        self._fs.createNewFile(self._path(f"{self._markers}/{number:012}.{label}.{name}"))

    def current(self) -> Report | None:
        """The report published last, or None before the first."""
        folder = self._path(self._markers)
        if not self._fs.exists(folder):
            return None
        names = [status.getPath().getName() for status in self._fs.listStatus(folder)]
        newest = max((name for name in names if not name.startswith((".", "_"))), default=None)
        if newest is None:
            return None
        number, label, name = newest.split(".")
        return Report(int(number), label, f"{self.place}/reports/{name}")
