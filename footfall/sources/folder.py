"""A data source for the text lines of every file in a folder.

Spark's own file sources skip files whose names start with ``.`` or ``_``.  This one
reads them too.  Large files are read in parts, by several tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "line_id long, file string, line string"
# Bytes that one task reads, that are read at once, and that make one batch of lines.
PART_BYTES = 64 << 20
READ_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
LINE_END = re.compile(rb"\r\n|\r|\n")


def lines_between(file, start: int, stop: int, read_bytes: int = READ_BYTES) -> Iterator[tuple[int, bytes]]:
    """``(offset, line)`` for the lines of an open file that begin from ``start`` up to
    ``stop``.  A line feed, a carriage return or both together end a line."""
    # One byte earlier, to see whether a line begins right at the start.
    at = max(start - 1, 0)
    file.seek(at)
    held, begun = b"", start == 0
    while True:
        data = file.read(read_bytes)
        held, done = held + data, 0
        for end in LINE_END.finditer(held):
            if data and end.end() == len(held) and end.group() == b"\r":
                break  # Its line feed may be the next byte.
            if begun:
                yield at + done, held[done:end.start()]
            begun, done = True, end.end()
            if at + done >= stop:
                return
        held, at = held[done:], at + done
        if not data:
            if begun and held:
                yield at, held
            return


@dataclass
class FilePart(InputPartition):
    path: str
    number: int
    start: int
    stop: int


class FolderReader(DataSourceReader):
    def __init__(self, options):
        path = options.get("path")
        if not path:
            raise ValueError("name the folder to read")
        # Hadoop writes local paths with a single slash, Arrow wants none of the scheme.
        path = re.sub("^file:/+", "/", path)
        self.recursive = options.get("recursive", "false").lower() == "true"
        self.part_bytes = int(options.get("part_bytes", PART_BYTES))
        self.path = path

    def partitions(self) -> list[FilePart]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(root, recursive=self.recursive))
        found = sorted((f for f in found if f.type == fs.FileType.File), key=lambda f: f.path)
        # An empty folder still needs a part, which then has no lines.
        return [FilePart(f.path, i, a, min(a + self.part_bytes, f.size)) for i, f in enumerate(found)
                for a in range(0, f.size, self.part_bytes)] or [FilePart("", 0, 0, 0)]

    def read(self, part: FilePart) -> Iterator[pa.RecordBatch]:
        if not part.path:
            return
        ids, lines, size = [], [], 0

        def batch() -> pa.RecordBatch:
            return pa.record_batch({"line_id": pa.array(ids, pa.int64()), "file": pa.array([part.path] * len(ids), pa.string()),
                                    "line": pa.array(lines, pa.string())})

        with fs.FileSystem.from_uri(self.path)[0].open_input_file(part.path) as file:
            for offset, line in lines_between(file, part.start, part.stop):
                ids.append((part.number << 44) + offset)
                lines.append(line.decode("utf-8", "replace"))
                size += len(line)
                if size > BATCH_BYTES:
                    yield batch()
                    ids, lines, size = [], [], 0
        yield batch()


class FolderLines(DataSource):
    """``spark.read.format("folder_lines").load(folder)``; the option ``recursive``
    also reads the folders below."""

    @classmethod
    def name(cls) -> str:
        return "folder_lines"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options)


def read_folder(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """``(line_id, file, line)`` for every line of every file in the folder ``path``,
    hidden and marker files included.  Line ids increase through each file.  Bytes that
    are no UTF-8 become replacement characters."""
    spark.dataSource.register(FolderLines)
    return spark.read.format("folder_lines").option("recursive", str(recursive).lower()).load(path)
