-- The production rows that aren't placeholders, with their totals and whether their month is usable.
SELECT delivery_id, row_number, month,
       coalesce(sum(value ORDER BY component_no) FILTER (component_no > 0), 0) AS component_sum,
       max(value) FILTER (field = 'canada_total') AS reported_total, bool_or(field = 'canada_total') AS has_total,
       coalesce(month <= timezone('UTC', retrieved_at), false)
           AND row_number = min(row_number) OVER (PARTITION BY delivery_id, month) AS good_month
FROM production_cells
GROUP BY delivery_id, row_number, month, retrieved_at
