"""A log that grows, rotates and is cut anywhere gives the same lines and the same board. All lines are invented."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.ranking import top_n
from clickpulse.plans import access, hot_pages
from clickpulse.sources.growing_log import LogReader
from clickpulse.streaming import log_pages

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def log_lines(n):
    r = random.Random(5)
    lines = []
    for i in range(n):
        # 192.0.2.0/24 is reserved for examples.
        at = START + dt.timedelta(seconds=i * 3 - r.choice([0, 0, 0, 30, 90, 700]))
        lines.append(f"192.0.2.1 - - {at:%d/%m/%Y:%H:%M:%S} +0000 {r.choice(['GET', 'GET', 'POST'])} /{r.choice('abcdef')}é")
    return lines[: n // 2] + ["", "no request", lines[0], lines[0], "x" * 500] + lines[n // 2 :]


def append(folder, number, data):
    with open(os.path.join(folder, f"access.log.{number}"), "ab") as f:
        f.write(data)


@pytest.mark.parametrize("range_bytes", [7, 100, 1 << 20])
def test_lines_do_not_depend_on_cuts(scratch_dir, range_bytes, monkeypatch):
    monkeypatch.setattr("clickpulse.sources.growing_log.BACK_BYTES", 5)
    monkeypatch.setattr("clickpulse.sources.growing_log.READ_BYTES", 11)
    data = "\n".join(["first", "", "é\r", "a much longer line than a range", "last"]).encode() + b"\nunfinished"
    reader, r, got = LogReader({"path": scratch_dir, "rangebytes": str(range_bytes)}), random.Random(range_bytes), []
    offset, at, number = reader.initialOffset(), 0, 8
    append(scratch_dir, "txt", b"not numbered\n")
    while at < len(data):
        size = r.randrange(1, 30)
        append(scratch_dir, number, data[at : at + size])
        at, number = at + size, number + r.randrange(2)
        end = reader.latestOffset()
        for part in reader.partitions(offset, end):
            for batch in reader.read(part):
                got += zip(*(c.to_pylist() for c in batch.columns))
        offset = end
    assert [value for _, value in got] == ["first", "", "é\r", "a much longer line than a range", "last"]
    assert [seq for seq, _ in got] == sorted({seq for seq, _ in got})


def test_board_of_a_growing_log(spark, scratch_dir):
    log, out = scratch_dir + "/log", scratch_dir + "/out"
    os.makedirs(log)
    lines = log_lines(300)
    data = "".join(line + "\n" for line in lines).encode()
    cuts = [0, 1000, 1013, 9000, len(data)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        append(log, 9 + i // 2, data[a:b])
        state = log_pages.run_log_board(spark, log, out)
    table = spark.createDataFrame([(i, None, line) for i, line in enumerate(lines)], "seq long, server string, value string")
    parsed = access.parse_lines(table)
    expected = top_n(hot_pages.late_counts(access.accepted(parsed)), "url", hot_pages.TOP_N)
    assert sorted(map(tuple, state.board.current_board().collect())) == sorted(map(tuple, expected.collect()))
    assert state.quarantine.appended().count() == access.rejected(parsed).count() == 3
    late = hot_pages.late_rows_of(access.accepted(parsed))
    columns = [F.col(c) for c in ("ts", "method", "url")]
    assert late.count() > 0
    assert sorted(map(tuple, state.late.appended().select(*columns).collect())) == sorted(map(tuple, late.select(*columns).collect()))
