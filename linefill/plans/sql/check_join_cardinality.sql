-- Months in which several helper rows compete for one capacity figure.
SELECT delivery_id, date, capacity_basis, count(*) AS helper_rows,
       min(row_no) AS first_row_number, max(row_no) AS last_row_number
FROM capacity_helper_rows
GROUP BY ALL HAVING count(*) > 1
