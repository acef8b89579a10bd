-- Page-view rows once per seq.
SELECT DISTINCT * FROM user_actions WHERE behavior = 'pv'
