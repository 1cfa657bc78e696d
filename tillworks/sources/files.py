"""Helpers for any file system Spark is configured to use: local, HDFS or an object store."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

from tillworks.errors import JobError, MissingInputError

_SUCCESS_MARKER = "_SUCCESS"
_BUFFER_BYTES = 4096


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require(spark: SparkSession, path: str, description: str) -> None:
    """Raise `MissingInputError`, with `description` in the message, if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} is missing: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of a folder's direct children, or nothing if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        children = fs.listStatusIterator(hadoop_path)
        while children.hasNext():
            yield children.next().getPath().getName()


def list_data_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in a folder, excluding markers and hidden files."""
    return (
        name
        for name in list_child_names(spark, folder)
        if not name.startswith(("_", "."))
    )


def first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the first name from `list_data_files`, or None, without listing the whole folder."""
    return next(list_data_files(spark, folder), None)


def mean_file_bytes(spark: SparkSession, folder: str) -> float:
    """Return the mean size in bytes of a folder's files, markers included; 0 if there are none."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength() / max(summary.getFileCount(), 1)


def read_first_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> set[str]:
    """Read the first non-blank line of each data file, decompressing it if needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    path_cls, line_reader_cls, text_cls, codec_factory_cls = (
        getattr(spark._jvm, f"org.apache.hadoop.{name}")
        for name in (
            "fs.Path",
            "util.LineReader",
            "io.Text",
            "io.compress.CompressionCodecFactory",
        )
    )
    codec_factory = codec_factory_cls(fs.getConf())
    line_buffer = text_cls()
    first_lines = set()
    for file_path in (
        path_cls(hadoop_path, name) for name in list_data_files(spark, folder)
    ):
        codec = codec_factory.getCodec(file_path)
        stream = fs.open(file_path)
        stream = codec.createInputStream(stream) if codec else stream
        with closing(
            line_reader_cls(stream, _BUFFER_BYTES, line_end and line_end.encode())
        ) as reader:
            while reader.readLine(line_buffer):
                if (line := line_buffer.toString().removeprefix("\ufeff")).strip():
                    first_lines.add(line)
                    break
    return first_lines


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the `_SUCCESS` marker that Spark uses to signal a completed write."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    fs.create(marker_path).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a `_SUCCESS` marker."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


class OwnedFolder:
    """A folder that did not exist before this run, so the run can safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_filesystem_and_path(spark, path)
        if self._system.exists(self._location):
            raise JobError(f"another job has already made {path}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the Spark application exits."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which outlives them."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise JobError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create an empty folder under the shared folder, to be deleted on application exit."""
    folder = OwnedFolder(
        spark, f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder that is kept until the application exits, and return its path."""
    return create_scratch_folder(spark, prefix).path
