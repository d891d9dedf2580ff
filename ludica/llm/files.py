"""Binary files in the folder that executors share, through any file system that Arrow can open."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def new_file(folder: str, ending: str) -> tuple[str, object]:
    """Location and open stream of a new file of the running task.

    Every attempt of a task gets a file of its own. What counts is the list of files that the finished
    tasks return, so what a lost or repeated attempt has written is never read.
    """
    path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{ending}"
    system, local = fs.FileSystem.from_uri(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(local, compression=None)


def open_file(path: str):
    system, local = fs.FileSystem.from_uri(path)
    return system.open_input_file(local)


def one_task_each(files: DataFrame, order: str) -> DataFrame:
    """Spread a written list of files so that each is read by a task of its own."""
    return files.repartitionByRange(max(1, files.count()), order)
