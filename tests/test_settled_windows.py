"""Windows settled from stored rows: each once, without a state store that grows with the input. All rows are invented."""

import datetime as dt

from clickpulse.operators.dedupe import distinct_seq
from clickpulse.plans import behavior, hot_items
from clickpulse.sources.tables import SCHEMAS
from clickpulse.streaming import board_messages, items, live_traffic
from clickpulse.streaming.hourly import SEQ
from clickpulse.streaming.source import stream_table

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
FIRST_END = int(START.timestamp() * 1000) + 300_000


def start(job):
    def run(records, out):
        queries = job(records, out)
        for query in queries:
            query.processAllAvailable()
            query.stop()
        return [p for query in queries for p in query.recentProgress]

    return run


def land(spark, folder, hours):
    records = [(0, i, START, "shop-behavior", f"1,7,3,pv,{int(START.timestamp()) + h * 3600}") for i, h in enumerate(hours)]
    spark.createDataFrame(records, SCHEMAS["action_records"]).coalesce(1).write.parquet(folder + "/action_records.parquet")


def test_the_item_board_needs_no_state_store(spark, scratch_dir):
    land(spark, scratch_dir, [0, 0, 40])
    progress = start(items.start_hot_items_board)(stream_table(spark, scratch_dir, "action_records"), scratch_dir + "/out")
    assert progress and not any(p["stateOperators"] for p in progress)


def test_views_are_kept_until_their_windows_are_settled(spark, scratch_dir):
    emitted = {}

    def emit(board, batch_id):
        emitted[batch_id] = {(r["window_end"], r["item_id"]): r["cnt"] for r in board.collect()}

    def view(seq, hour, behavior="pv"):
        return (seq, 1, 7, 1, behavior, START + dt.timedelta(hours=hour))

    def process(batch_id, *views):
        job.process(spark.createDataFrame(list(views), SCHEMAS["user_actions"]), batch_id)

    job = items.settled_boards(spark, scratch_dir, SEQ, lambda views: hot_items.board(distinct_seq(views)), emit)
    process(0, view(1, 0), view(2, 0))
    assert emitted == {}
    # A copy from the batch before counts once. A row that is no view moves the time on.
    process(1, view(2, 0), view(3, 30), view(4, 31, "buy"))
    hour = [i * 300_000 for i in range(12)]
    assert emitted == {1: {(FIRST_END + i, 7): 2 for i in hour}}
    last = [view(5, 60)]
    process(2, *last)
    process(2, *last)
    assert emitted[2] == {(FIRST_END + 30 * 3_600_000 + i, 7): 1 for i in hour}
    process(3, view(6, 90))
    process(4, view(7, 91))
    assert job.stored.versions() == [4, 5]
    assert sorted(r["seq"] for r in job.rows().collect()) == [6, 7]


def test_hourly_traffic_needs_no_state_store(spark, scratch_dir):
    land(spark, scratch_dir, [0, 0, 40])
    progress = start(live_traffic.start_hourly_traffic)(stream_table(spark, scratch_dir, "action_records"), scratch_dir + "/out")
    assert progress and not any(p["stateOperators"] for p in progress)


def test_board_messages_need_no_state_store(spark, scratch_dir):
    land(spark, scratch_dir, [0, 0, 40])
    progress = start(board_messages.start_board_messages)(stream_table(spark, scratch_dir, "action_records"), scratch_dir + "/out")
    assert progress and not any(p["stateOperators"] for p in progress)
    assert spark.read.parquet(scratch_dir + "/out/topic").count() == 12


def test_suspects_hold_every_reject(spark):
    # Invented lines, good and broken.
    big = "9223372036854775808"
    lines = [None, "", "1,2,3,pv", "1,2,3,pv,1772409600", "1,2,3,pv,1772409600,x", "1,2,3,pv,1772409600 ", "1,2,3,pv,1772409600\n", "1,2,3,p\nv,1772409600"]
    lines += [f"{big},2,3,pv,1772409600", f"1,{big},3,pv,1772409600", "1,2,2147483648,pv,1772409600", "1,2,3,,4102444800", "1,2,3,pv,946684799", "1,2,3,pv,17724096000", "x1,2,3,pv,1772409600"]
    records = spark.createDataFrame([(0, i, START, "t", line) for i, line in enumerate(lines)], SCHEMAS["action_records"])
    rejects = behavior.rejected(behavior.parse_deliveries(records)).collect()
    assert len(rejects) == 10 and behavior.rejected(behavior.parse_suspects(records)).collect() == rejects
    assert behavior.parse_suspects(records).count() < len(lines) - 2
