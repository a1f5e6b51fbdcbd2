-- The published rail table, without its transform time.
SELECT * EXCLUDE (is_current) FROM delivered_rail WHERE is_current
