-- Each distinct topic record with a value, as published.
SELECT 'behavior-lines' AS topic, value
FROM (SELECT DISTINCT topic_partition, topic_offset, value FROM action_records WHERE value IS NOT NULL)
