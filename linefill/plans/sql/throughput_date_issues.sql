-- Date, month and year errors of throughput rows.
SELECT * FROM (
    SELECT delivery_id, row_no AS row_number,
           unnest(CASE WHEN date IS NULL THEN ['date_format'] ELSE [
               CASE WHEN day(date) <> 1 THEN 'month_start' END,
               CASE WHEN date > timezone('UTC', retrieved_at)::DATE THEN 'future_date' END,
               CASE WHEN month_number IS NULL OR year_number IS NULL THEN 'month_year_type'
                    WHEN month_number NOT BETWEEN 1 AND 12 OR year_number NOT BETWEEN 1000 AND 9999
                         THEN 'month_year_range'
                    WHEN month_number <> month(date) OR year_number <> year(date) THEN 'month_year_match' END
           ] END) AS rule
    FROM throughput_values
) WHERE rule IS NOT NULL
