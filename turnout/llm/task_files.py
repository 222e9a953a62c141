"""Give Python tasks access to directories that Spark identifies by Hadoop URI.

Mounted directories, S3, Google Cloud Storage and Azure storage use Arrow's native clients, which read credentials
from the executor environment and do not start a JVM. Only HDFS has no native client: libhdfs starts a JVM in the
worker, so its heap is kept small.
"""

import os

from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from turnout.errors import SettingsError
from turnout.files import locate

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "wasb": "abfs",
    "wasbs": "abfss",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
}
HDFS_CLIENT_OPTIONS = "-Xmx96m -XX:+UseSerialGC"


def resolve_task_uri(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` to an Arrow URI for use in tasks. Fail fast on the driver if Arrow cannot open it."""
    file_system, path = locate(spark, folder)
    uri = to_arrow_uri(file_system.makeQualified(path).toUri().toASCIIString())
    try:
        open_folder(uri)
    except (ArrowException, OSError) as error:
        raise SettingsError(f"Python tasks cannot open {folder}: {error}") from error
    return uri


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to the equivalent Arrow URI."""
    scheme, _, location = hadoop_uri.partition(":")
    if scheme not in ARROW_SCHEMES:
        raise SettingsError(
            f"Python tasks cannot open {hadoop_uri}; use one of {', '.join(ARROW_SCHEMES)}"
        )
    return f"{ARROW_SCHEMES[scheme]}:{location}"


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI from ``resolve_task_uri``."""
    os.environ.setdefault("LIBHDFS_OPTS", HDFS_CLIENT_OPTIONS)
    return FileSystem.from_uri(uri)
