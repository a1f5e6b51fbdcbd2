-- Each feed's last logged row count.
SELECT feed_id, source_name, max(l.line_id) AS line_id, arg_max(l.total_rows, l.line_id) AS total_rows,
       count(l.line_id) AS usable_lines
FROM feeds LEFT JOIN usable_count_lines l USING (source_name)
GROUP BY feed_id, source_name
