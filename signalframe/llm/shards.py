"""Binary files written by tasks into a shared folder.

Every attempt of a task writes a file of its own name, and only the rows of
the attempts that Spark accepted name files in the manifest.  So lost
executors, retries and speculative copies leave no wrong or doubled file.
"""

from __future__ import annotations

import uuid

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def shared(spark: SparkSession, folder: str) -> str:
    """The folder as a full URI by Spark's own rules, so tasks write where Spark reads.

    A path without a scheme belongs to the cluster's default file system, which tasks cannot tell.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def located(path: str) -> tuple[FileSystem, str]:
    """File system and path of a URI, or of a plain local path."""
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path) if "://" in path else (LocalFileSystem(), path)


def create(folder: str, ending: str):
    """A new file in the folder: (its path, the open file)."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{ending}"
    system, name = located(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(name)


def opened(path: str):
    system, name = located(path)
    return system.open_input_stream(name)
