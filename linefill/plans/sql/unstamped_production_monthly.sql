-- The published production table, without its transform time.
SELECT * EXCLUDE (is_current) FROM delivered_production WHERE is_current
