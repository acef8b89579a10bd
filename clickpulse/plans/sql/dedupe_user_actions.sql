-- Typed behaviour rows once per seq.
SELECT DISTINCT * FROM user_actions
