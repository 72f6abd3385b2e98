"""Hadoop FileSystem helpers for operations that Spark's readers do not expose."""

from fnmatch import fnmatchcase
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. The path must exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def get_version_token(spark: SparkSession, path: str) -> str:
    """Return a token that changes when a file is rewritten or a folder gains or loses files."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = filesystem.getContentSummary(hadoop_path)
    status = filesystem.getFileStatus(hadoop_path)
    return (
        f"{summary.getFileCount()}-{summary.getLength()}-{status.getModificationTime()}"
    )


def list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List the non-empty hidden files that Spark skips when reading a folder, file or glob."""
    parent, _, name = path.rstrip("/").rpartition("/")
    hidden_files = []
    for folder, name_pattern in ((path, "*"), (parent or ".", name)):
        filesystem, glob_path = _get_filesystem_and_path(spark, f"{folder}/[_.]*")
        hidden_files += [
            file.getPath().toString()
            for file in filesystem.globStatus(glob_path) or []
            if file.isFile()
            and file.getLen()
            and fnmatchcase(file.getPath().getName(), name_pattern)
        ]
    return [file for file in hidden_files if not file.endswith((".crc", "/_SUCCESS"))]


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, with the scheme that Spark would use for it."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def list_completed_outputs(spark: SparkSession, folder: str) -> list[str]:
    """List the names of subfolders with a ``_SUCCESS`` marker; empty if ``folder`` is missing."""
    filesystem, glob_path = _get_filesystem_and_path(spark, f"{folder}/*/_SUCCESS")
    markers = filesystem.globStatus(glob_path) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder. Raises ``FileExistsError`` if ``path`` already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)


def create_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/statmill-{uuid4().hex}"
    create_folder(spark, path)
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    return path
