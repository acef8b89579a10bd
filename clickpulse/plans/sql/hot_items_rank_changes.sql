-- The board after every view, and after the one before it, from the counts that items reached so far.
WITH views AS (SELECT DISTINCT seq, item_id, epoch_ms(ts) AS ms FROM user_actions WHERE behavior = 'pv' AND item_id IS NOT NULL),
placed AS (SELECT (ms // 300000 + i) * 300000 AS window_end, seq, item_id FROM views, range(1, 13) AS r(i)),
steps AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY seq) AS step,
         row_number() OVER (PARTITION BY window_end, item_id ORDER BY seq) AS cnt
  FROM placed
),
spans AS (SELECT *, lead(step) OVER (PARTITION BY window_end, item_id ORDER BY step) AS until FROM steps),
boards AS (
  SELECT s.window_end, s.step, s.seq, c.item_id, c.cnt,
         row_number() OVER (PARTITION BY s.window_end, s.step ORDER BY c.cnt DESC, c.item_id) AS row_num
  FROM steps s JOIN spans c ON c.window_end = s.window_end AND c.step <= s.step AND (c.until IS NULL OR c.until > s.step)
  QUALIFY row_num <= 5
),
changed AS (
  SELECT n.window_end, n.seq, n.row_num, n.item_id, n.cnt, o.item_id AS old_item, o.cnt AS old_cnt
  FROM boards n LEFT JOIN boards o ON o.window_end = n.window_end AND o.step = n.step - 1 AND o.row_num = n.row_num
  WHERE o.item_id IS NULL OR o.item_id <> n.item_id OR o.cnt <> n.cnt
)
SELECT window_end, seq, row_num, true AS is_add, item_id, cnt FROM changed
UNION ALL
SELECT window_end, seq, row_num, false, old_item, old_cnt FROM changed WHERE old_item IS NOT NULL
