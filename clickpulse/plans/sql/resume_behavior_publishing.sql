SELECT topic_partition, topic_offset, 'behavior-lines' AS topic, any_value(value) AS value
FROM action_records r
LEFT JOIN (SELECT topic_partition AS p, next_offset FROM committed_offsets WHERE consumer_group = 'hot-items-board') c ON c.p = r.topic_partition
WHERE value IS NOT NULL AND (next_offset IS NULL OR topic_offset >= next_offset)
GROUP BY topic_partition, topic_offset
