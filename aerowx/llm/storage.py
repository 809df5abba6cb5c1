"""Files and tables that a job keeps in the cluster's shared folder while it runs."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from aerowx.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    Later steps read the files, so a lost executor costs no recomputation and nothing runs twice.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the folder's path within it."""
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def new_file(folder: str, suffix: str) -> str:
    """A name of its own for each attempt of a task, so that a repeated task never touches an earlier file."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"
