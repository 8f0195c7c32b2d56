"""Files that workers write and read themselves, in folders all of them share.

Paths may be local or a URI that Arrow's file systems know (``file:``, ``s3:``,
``gs:``, ``hdfs:``). A task writes under a name no other attempt uses and
reports it in its result rows, so only files of tasks that succeeded are read.
"""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs


def new_file(folder: str, number: int, ending: str) -> str:
    return f"{folder}/part-{number:06d}-{uuid.uuid4().hex}{ending}"


def open_output(path: str) -> BinaryIO:
    system, inner = fs.FileSystem.from_uri(path)
    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(inner, compression=None)


def open_input(path: str) -> BinaryIO:
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)
