"""Path and commit utilities for any Hadoop file system (local, HDFS, object stores).

This module only handles metadata; rows are always read and written by Spark tasks.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# Writer options that disable the _SUCCESS marker and, on the local file system, .crc checksum files.
DATA_FILES_ONLY = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_COMPLETE = "_COMPLETE"


class _FileSystem:
    """The JVM handles for one file system, looked up once and shared by all paths on it."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self.path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self.paths_of = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self.as_sequence = getattr(jvm, "scala.collection.mutable.ArraySeq").make
        self.handle = self.path(path).getFileSystem(spark._jsc.hadoopConfiguration())


class SharedPath:
    """A file or folder accessible to every executor."""

    def __init__(
        self, spark: SparkSession, path: object, file_system: _FileSystem | None = None
    ):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._files = file_system or _FileSystem(spark, self._text)
        self._fs = self._files.handle

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{child}", self._files)

    @cached_property
    def _path(self):
        return self._files.path(self._text)

    @cached_property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def mounted_at(self) -> str | None:
        """The local path, or None unless it is on a POSIX mount and the JVM encodes file names as UTF-8."""
        scheme, _, path = self.uri.partition(":")
        system = getattr(self.spark._jvm, "java.lang.System")
        is_posix_utf8 = (
            system.getProperty("sun.jnu.encoding") == "UTF-8"
            and system.getProperty("file.separator") == "/"
        )
        return (
            path
            if scheme == "file" and is_posix_utf8 and not path.startswith("//")
            else None
        )

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self.uri.rpartition("/")[0], self._files)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def entries(self) -> list[str]:
        """Return the sorted names of this folder's direct children, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        # Fetch the paths as a single string to avoid one Py4J call per path.
        listing = self._files.as_sequence(
            self._files.paths_of(self._fs.listStatus(self._path))
        ).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has_files(self) -> bool:
        """Check recursively whether this folder contains anything other than `key=value` partition folders."""
        return any(
            "=" not in name or (self / name).has_files() for name in self.entries()
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(
                getattr(self.spark._jvm, "org.apache.commons.io.IOUtils").toByteArray(
                    stream
                )
            ).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def new_subfolder(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subfolder."""
        folder = OwnedFolder(
            self.spark, f"{self._text}/{prefix}-{uuid.uuid4().hex}", self._files
        )
        folder.make_folder()
        return folder

    def make_if_absent(self) -> OwnedFolder | None:
        """Create this folder and return it as an `OwnedFolder`, or return None if it already exists."""
        if self.exists():
            return None
        self.make_folder()
        return OwnedFolder(self.spark, self._text, self._files)

    def is_published(self) -> bool:
        """Return whether `publish` has completed for this folder."""
        return (self / _COMPLETE).exists()

    def check_unused(self) -> None:
        if self.entries():
            raise FileExistsError(
                f"{self} already holds files that this library did not publish"
            )

    def publish(self, write: Callable[[OwnedFolder], object]) -> OwnedFolder | None:
        """Write this folder exactly once. Return it as an `OwnedFolder`, or None if it is already published.

        `write` populates a hidden sibling folder, which is then renamed. A failure before the rename
        leaves nothing at this path, so the caller can safely retry. Files of unknown origin are never
        overwritten.
        """
        if self.is_published():
            return None
        self.check_unused()
        staging = self.parent.new_subfolder("_attempt")
        try:
            write(staging)
            if self.exists():
                StagedCommit(staging, self, staging.name).finish()
                (self / _COMPLETE).write_text("")
            else:
                (staging / _COMPLETE).write_text("")
                staging.move_to(self)
        finally:
            staging.remove()
        return OwnedFolder(self.spark, self._text, self._files)


class OwnedFolder(SharedPath):
    """A folder created by the current run. This is the only path type that supports deletion."""

    def __truediv__(self, child: str) -> OwnedFolder:
        return OwnedFolder(self.spark, f"{self._text}/{child}", self._files)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def withdraw(self) -> None:
        """Delete a published folder, marker first, so that an interruption never leaves partial data published."""
        (self / _COMPLETE).remove()
        self.remove()

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def move_partitions(staged: str, table: str) -> None:
    """Move staged partition folders into a table on a local mount, merging existing partitions file by file."""
    for name in os.listdir(staged.encode()):
        source, target = (
            os.path.join(folder.encode(), name) for folder in (staged, table)
        )
        if os.path.exists(target):
            for file in os.listdir(source):
                os.rename(os.path.join(source, file), os.path.join(target, file))
        else:
            os.rename(source, target)


class StagedCommit:
    """Moves staged files into the matching partitions of a table using Hadoop's `FileOutputCommitter`.

    The staging folder is passed to the committer as committed task output, so the move takes one call
    regardless of the partition count and never lists the table. After an interruption, a commit
    with the same `key` moves the remaining files.
    """

    def __init__(self, staged: SharedPath, table: SharedPath, key: str):
        self.staged, self.table = staged, table
        # Spark writes as attempt 0, so a nonzero ID avoids committing files left by a crashed write.
        self._attempt = zlib.crc32(key.encode()) >> 1 | 1
        self._waiting = table / f"_temporary/{self._attempt}/task_{key}"
        self._made: OwnedFolder | None = None

    def finish(self) -> None:
        self.move()
        self.clean_up()

    def move(self) -> None:
        if self.staged.exists():
            self._made = self._waiting.parent.make_if_absent()
            self.staged.move_to(self._waiting)
        if self._waiting.exists():
            self._run_committer()

    def clean_up(self) -> None:
        """Delete the empty temporary folders, but only if the current run staged them."""
        if self._made and isinstance(self.staged, OwnedFolder):
            self._made.remove()

    def take_back(self, names: Iterable[str], prefix: str) -> None:
        """Roll back a partial or complete `move` of the entries `names`, whose files all start with `prefix`."""

        def move_back(committed: SharedPath, pending: SharedPath) -> None:
            for name in committed.entries():
                if name.startswith(prefix):
                    pending.make_folder()
                    (committed / name).move_to(pending / name)
                elif "=" in name:
                    move_back(committed / name, pending / name)

        if self._waiting.exists():
            merged = set(self._waiting.entries())
            for name in names:
                (move_back if name in merged else SharedPath.move_to)(
                    self.table / name, self._waiting / name
                )
            self._waiting.move_to(self.staged)

    def _run_committer(self) -> None:
        spark = self.table.spark

        def new_hadoop_object(class_name: str, *args: object):
            return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")(*args)

        conf = new_hadoop_object("conf.Configuration", spark._jsc.hadoopConfiguration())
        conf.set("mapreduce.job.application.attempt.id", str(self._attempt))
        conf.set("mapreduce.fileoutputcommitter.algorithm.version", "1")
        conf.set("mapreduce.fileoutputcommitter.cleanup.skipped", "true")
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        job = new_hadoop_object(
            "mapreduce.task.JobContextImpl", conf, new_hadoop_object("mapreduce.JobID")
        )
        new_hadoop_object(
            "mapreduce.lib.output.FileOutputCommitter", self.table._path, job
        ).commitJob(job)


@dataclass(frozen=True)
class VersionedDocument:
    """A small single-writer JSON document. Each change atomically adds a numbered version."""

    folder: SharedPath

    def read(self) -> dict | None:
        versions = self.folder.entries()
        return (
            json.loads((self.folder / versions[-1]).read_text()) if versions else None
        )

    def write(self, content: dict) -> None:
        """Write `content` as a new version, unless it matches the latest one."""
        if content != self.read():
            temp_file = self.folder / f"_draft-{uuid.uuid4().hex}"
            temp_file.write_text(json.dumps(content))
            temp_file.move_to(self.folder / f"{len(self.folder.entries()):010d}.json")
