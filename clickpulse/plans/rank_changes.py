"""What every single view changes on the hot-items board, for a display that follows it live.

Views are cut into blocks by arrival. For every block, the counts its items had before it and the boards it starts
from are worked out with joins and aggregates over all blocks at once (:mod:`clickpulse.operators.as_of`). Each
block is then replayed view by view in its own task. Counts only grow, so a board can change only by items that the
block holds, and no other item's count is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.timewin import epoch_ms, pane_index, window_ends, windows_per_pane
from clickpulse.operators.arrival import block_of
from clickpulse.operators.as_of import top_n_as_of
from clickpulse.plans import hot_items as H
from clickpulse.sources.tables import read_table, shared_dir

# Views of one block, which one task replays. Arrival numbers may have gaps, so blocks are cut by the number of views.
BLOCK = 20_000
WINDOWS = windows_per_pane(H.SIZE_MS, H.SLIDE_MS)
CHANGES = "window_end long, seq long, row_num long, is_add boolean, item_id long, cnt long"


def replay(views: list[tuple[int, int, int]], counts: dict, boards: dict, n: int, windows: int, slide_ms: int):
    """Rank changes ``(window_end, seq, row_num, is_add, item, cnt)`` of ``(seq, pane, item)`` views in order.

    ``counts`` holds the views so far per (window, item), ``boards`` the ranked ``(-cnt, item)`` per window; both are
    brought up to date.
    """
    for seq, pane, item in views:
        for end in range((pane + 1) * slide_ms, (pane + windows + 1) * slide_ms, slide_ms):
            cnt = counts.get((end, item), 0) + 1
            counts[end, item] = cnt
            board = boards.setdefault(end, [])
            entry = (-cnt, item)
            if len(board) == n and entry > board[-1]:
                continue
            old = list(board)
            if (1 - cnt, item) in board:
                board.remove((1 - cnt, item))
            board.append(entry)
            board.sort()
            del board[n:]
            for i, new in enumerate(board):
                before = old[i] if i < len(old) else None
                if before != new:
                    if before:
                        yield end, seq, i + 1, False, before[1], -before[0]
                    yield end, seq, i + 1, True, new[1], -new[0]


def arrival_block(views: DataFrame, block: int = BLOCK) -> Column:
    """The number, from 0, of the block of about ``block`` views that a view arrived in."""
    # The views before the measured range have block -1.
    return block_of(views, "seq", None, rows=block, least=1) + 1


def rank_changes(views: DataFrame, n: int = H.TOP_N, block: int = BLOCK) -> DataFrame:
    """``(window_end, seq, row_num, is_add, item_id, cnt)``: per view and window, the ranks that the view changes.

    ``views`` has unique ``seq``, the order of arrival. A changed rank gives its old entry with ``is_add`` false, if it
    had one, and the new one with ``is_add`` true.
    """
    placed = views.select(arrival_block(views, block).alias("block"), "seq", pane_index(epoch_ms("ts"), H.SLIDE_MS).alias("pane"), "item_id")
    panes = placed.groupBy("block", "pane", "item_id").agg(F.count(F.lit(1)).alias("_n"))
    in_windows = panes.select("block", "item_id", "_n", F.explode(window_ends(F.col("pane"), F.lit(1), WINDOWS, H.SLIDE_MS)).alias("window_end"))
    own = Window.partitionBy("window_end", "item_id").orderBy("block")
    shared_dir(views.sparkSession)
    # Kept, because the boards and the counts of every block start from it.
    totals = in_windows.groupBy("window_end", "item_id", "block").agg(F.sum("_n").alias("_n")).withColumns({
        "cnt": F.sum("_n").over(own), "until": F.lead("block").over(own) + 1
    }).checkpoint()

    levels = totals.select("window_end", "item_id", "cnt", (F.col("block") + 1).alias("since"), "until")
    starts = totals.select("window_end", F.col("block").alias("position")).distinct()
    boards = top_n_as_of(levels, starts, "item_id", n)
    state = boards.select(F.col("position").alias("block"), "window_end", "item_id", "cnt", F.lit(True).alias("ranked")).unionByName(
        totals.select("block", "window_end", "item_id", (F.col("cnt") - F.col("_n")).alias("cnt"), F.lit(False).alias("ranked"))
    )

    def changes(arrived, known):
        import pyarrow as pa

        counts, ranked = {}, {}
        for end, item, cnt, on_board in zip(*(known[c].to_pylist() for c in ("window_end", "item_id", "cnt", "ranked"))):
            if on_board:
                ranked.setdefault(end, []).append((-cnt, item))
            else:
                counts[end, item] = cnt
        for board in ranked.values():
            board.sort()
        arrived = arrived.sort_by("seq")
        views = zip(*(arrived[c].to_pylist() for c in ("seq", "pane", "item_id")))
        columns = list(zip(*replay(views, counts, ranked, n, WINDOWS, H.SLIDE_MS))) or [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
        names = ["window_end", "seq", "row_num", "is_add", "item_id", "cnt"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return placed.groupBy("block").cogroup(state.groupBy(F.col("block").alias("of"))).applyInArrow(changes, CHANGES)


def hot_items_rank_changes(spark: SparkSession, data_dir: str, n: int = H.TOP_N) -> DataFrame:
    """The ranks of the hot-items board that every arriving view changes."""
    return rank_changes(H.counted_views(read_table(spark, data_dir, "user_actions")), n)
