-- Topic records once per partition and offset.
SELECT DISTINCT * FROM action_records
