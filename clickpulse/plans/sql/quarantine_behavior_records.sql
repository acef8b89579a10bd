-- Rejected topic records, each with the first check it fails.
WITH r AS (
  SELECT DISTINCT topic_partition, topic_offset, value, string_split(value, ',') AS f FROM action_records
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') THEN TRY_CAST(trim(f[1], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') THEN TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(f[3], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') THEN TRY_CAST(trim(f[3], ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS category_id,
    CASE WHEN regexp_full_match(f[5], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') THEN TRY_CAST(trim(f[5], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS secs
  FROM r
), q AS (
  SELECT topic_partition, topic_offset, value,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN len(f) < 5 THEN 'too_few_fields'
         WHEN user_id IS NULL THEN 'bad_user_id'
         WHEN item_id IS NULL THEN 'bad_item_id'
         WHEN category_id IS NULL THEN 'bad_category_id'
         WHEN secs IS NULL OR secs NOT BETWEEN 946684800 AND 4102444799 THEN 'bad_ts'
    END AS reason
  FROM p
)
SELECT * FROM q WHERE reason IS NOT NULL
