"""A log as a stream of its lines while it grows and rotates.

Spark's file streams read a file once, when it appears, so they cannot follow one that is still being written. This
source keeps the number of the newest file and how many of its bytes were read. Each batch takes what was appended
since, cut into ranges that tasks read side by side.

The numbered files are one text in number order, and only a line feed ends a line. A line belongs to the range that
holds its line feed: the task reads back for the line's start, in an earlier file if need be, and leaves the
unfinished end of its range to a later one. So neither ranges, batches nor files change the lines. ``seq`` is the place
of the line feed and gives the order of the lines without counting them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

NAME = "growing_log"
NUMBER = r"([0-9]+)"  # the first digits of a file's name
# seq is the file number times this, plus the place in the file: files of up to a terabyte.
FILE_SPAN = 1 << 40
RANGE_BYTES = 64 << 20
READ_BYTES = 4 << 20
BACK_BYTES = 64 << 10


@dataclass
class LogRange(InputPartition):
    number: int
    start: int
    stop: int


class LogReader(DataSourceStreamReader):
    def __init__(self, options) -> None:
        self.path = options["path"]
        self.number = options.get("number", NUMBER)
        self.range_bytes = int(options.get("rangebytes", RANGE_BYTES))

    def _files(self) -> tuple:
        """The file system, and path and size of every numbered file by its number."""
        from pyarrow import fs

        system, folder = fs.FileSystem.from_uri(self.path)
        found = {}
        for info in system.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
            match = re.search(self.number, info.base_name)
            if info.is_file and match and not info.base_name.startswith((".", "_")):
                found[int(match[1])] = (info.path, info.size)
        return system, dict(sorted(found.items()))

    def initialOffset(self) -> dict:
        return {"file": 0, "bytes": 0}

    def latestOffset(self) -> dict:
        _, files = self._files()
        if not files:
            return self.initialOffset()
        newest = max(files)
        return {"file": newest, "bytes": files[newest][1]}

    def partitions(self, start: dict, end: dict) -> list[LogRange]:
        _, files = self._files()
        ranges = []
        for number, (_, size) in files.items():
            if start["file"] <= number <= end["file"]:
                first = start["bytes"] if number == start["file"] else 0
                last = end["bytes"] if number == end["file"] else size
                ranges += [LogRange(number, at, min(at + self.range_bytes, last)) for at in range(first, last, self.range_bytes)]
        return ranges

    def read(self, partition: LogRange) -> Iterator:
        import pyarrow as pa

        system, files = self._files()
        with system.open_input_file(files[partition.number][0]) as f:
            f.seek(partition.start)
            at, unfinished = partition.start, None
            while at < partition.stop:
                data = f.read(min(READ_BYTES, partition.stop - at))
                *lines, rest = data.split(b"\n")
                if lines:
                    if unfinished is None:
                        unfinished = [self._line_start(system, files, partition.number, partition.start)]
                    lines[0] = b"".join([*unfinished, lines[0]])
                    ends, end = [], at - 1
                    for i, line in enumerate(lines):
                        end += 1 + (len(line) - sum(map(len, unfinished)) if i == 0 else len(line))
                        ends.append(partition.number * FILE_SPAN + end)
                    values = [line.decode("utf-8", "replace") for line in lines]
                    yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()), pa.array(values, pa.string())], ["seq", "value"])
                    unfinished = [rest]
                elif unfinished is not None:
                    unfinished.append(rest)
                else:
                    unfinished = [self._line_start(system, files, partition.number, partition.start), rest]
                at += len(data)

    def _line_start(self, system, files: dict, number: int, at: int) -> bytes:
        """What the line that goes on at byte ``at`` of a file holds before it."""
        pieces = []
        for n in sorted((n for n in files if n <= number), reverse=True):
            path, size = files[n]
            at = at if n == number else size
            with system.open_input_file(path) as f:
                while at > 0:
                    start = max(0, at - BACK_BYTES)
                    f.seek(start)
                    data = f.read(at - start)
                    cut = data.rfind(b"\n")
                    pieces.append(data[cut + 1 :])
                    if cut >= 0:
                        return b"".join(reversed(pieces))
                    at = start
        return b"".join(reversed(pieces))


class GrowingLog(DataSource):
    @classmethod
    def name(cls) -> str:
        return NAME

    def schema(self) -> str:
        return "seq long, value string"

    def streamReader(self, schema) -> LogReader:
        return LogReader(self.options)


def stream_log(spark: SparkSession, path: str, number: str = NUMBER, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The lines of the numbered files in the folder ``path`` as a stream of ``(seq, value)``.

    ``number`` is a pattern whose first group is a file's number in its name. Files without one are left out, as are
    hidden ones. Files may be removed once a later file is being read.
    """
    spark.dataSource.register(GrowingLog)
    return spark.readStream.format(NAME).option("number", number).option("rangeBytes", range_bytes).load(path)
