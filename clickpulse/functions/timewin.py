"""Event-time arithmetic on epoch milliseconds.

Windows are aligned to the epoch and half-open, ``[start, end)``. A sliding window of ``size``
that starts every ``slide`` is identified by its end in epoch milliseconds. When ``slide``
divides ``size``, time is cut into panes of length ``slide``; the pane with index ``p`` covers
``[p * slide, (p + 1) * slide)`` and belongs to the windows ending at ``(p + i) * slide`` for
``i = 1 .. size / slide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
HOUR_MS = 3_600_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp column, independent of the session time zone."""
    return F.unix_millis(col_of(ts))


def floor_div(value: str | Column, divisor: int) -> Column:
    """Integer division rounding towards minus infinity, kept in 64-bit integers."""
    v = col_of(value)
    return F.call_function("div", v - F.pmod(v, F.lit(divisor)), F.lit(divisor))


def pane_index(ms: str | Column, slide_ms: int) -> Column:
    return floor_div(ms, slide_ms)


def tumbling_end(ms: str | Column, size_ms: int) -> Column:
    """End of the tumbling window that contains the time, in epoch milliseconds."""
    return (floor_div(ms, size_ms) + 1) * F.lit(size_ms)


def windows_per_pane(size_ms: int, slide_ms: int) -> int:
    if size_ms <= 0 or slide_ms <= 0 or size_ms % slide_ms:
        raise ValueError(f"window size {size_ms} ms must be a positive multiple of the slide {slide_ms} ms")
    return size_ms // slide_ms


def window_ends(pane: Column, first: Column, windows: int | Column, slide_ms: int) -> Column:
    """Array of the ends (epoch ms) of windows ``first .. windows`` that contain the pane.

    A stepped ``sequence`` stays in generated code, unlike a lambda over an index sequence.
    Callers keep ``first <= windows``.
    """
    p = pane.cast("long")
    last = F.lit(windows) if isinstance(windows, int) else windows
    step = F.lit(slide_ms).cast("long")
    return F.sequence((p + first.cast("long")) * step, (p + last.cast("long")) * step, step)


def first_open_window(
    pane: str | Column,
    prior_max_ms: str | Column,
    slide_ms: int,
    windows: int,
    grace_ms: int,
) -> Column:
    """Index ``i`` (1-based) of the first window of the pane still open for a row.

    A window ending at ``E`` is open for a row when the largest earlier event time ``M`` is
    absent or ``M < E + grace``. Open windows of a pane form a suffix ``i .. windows``; the
    result is ``windows + 1`` when none is open.
    """
    m = col_of(prior_max_ms)
    first = floor_div(m - F.lit(grace_ms), slide_ms) - col_of(pane) + 1
    clamped = F.least(F.greatest(first, F.lit(1)), F.lit(windows + 1))
    return F.when(m.isNull(), F.lit(1)).otherwise(clamped).cast("int")
