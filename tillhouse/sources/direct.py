"""Direct file access through PyArrow, to work around two limitations of Spark scans.

A scan cannot stop after a file's first line, and it skips or rejects some file names. Arrow
supports local filesystems, S3, GCS, Azure and, where libhdfs is installed, HDFS.
"""

import io
import math
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from tillhouse.sources.filesystem import FileEntry


@dataclass(frozen=True)
class DirectFolder:
    """A folder on an Arrow filesystem. It is serializable, so it can be used in Spark tasks."""

    system: fs.FileSystem
    path: str

    @classmethod
    def reach(cls, uri: str) -> Self | None:
        """Resolve a Hadoop URI to a folder, or return None if Arrow cannot access it."""
        try:
            arrow_fs, path = fs.FileSystem.from_uri(
                quote(re.sub("^s3a:", "s3:", uri), safe="%/:@")
            )
            is_folder = arrow_fs.get_file_info(path).type == fs.FileType.Directory
        except (OSError, pa.ArrowException):
            return None
        return cls(arrow_fs, path) if is_folder else None

    def files(self) -> Iterator[FileEntry]:
        """List the files in the folder, non-recursively."""
        for info in self.system.get_file_info(fs.FileSelector(self.path)):
            if info.is_file:
                yield FileEntry(info.base_name, info.size, info.mtime_ns // 1000)

    def lines(self, name: str, start: int = 0, end: float = math.inf) -> Iterator[str]:
        """Yield the lines of a file that begin after byte `start` (or at 0) and no later than `end`.

        As in a Spark scan, line endings and a leading byte order mark are stripped.
        """
        with io.BufferedReader(
            self.system.open_input_file(f"{self.path}/{name}")
        ) as stream:
            offset = stream.seek(start) + len(stream.readline()) if start else 0
            while offset <= end and (line := stream.readline()):
                text = line if offset else line.removeprefix(BOM_UTF8)
                offset += len(line)
                yield text.removesuffix(b"\n").removesuffix(b"\r").decode(
                    errors="replace"
                )
