-- Each rail workbook's update label and its date.
WITH cells AS (
    SELECT * FROM cell_dates WHERE sheet = 'CrudeOilExportsByRail' AND col_no BETWEEN 1 AND 8
), chosen AS (
    SELECT c.delivery_id, regexp_replace(c.cell_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS report_label,
           IF(c.has_fragment, c.update_date, n.update_date) AS report_date
    FROM cells c LEFT JOIN cells n ON (n.delivery_id, n.row_no, n.col_no) = (c.delivery_id, c.row_no, c.col_no + 1)
    WHERE regexp_matches(lower(c.tidy_text), 'last updated|data current as of')
      AND (c.has_fragment OR n.col_no IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY c.delivery_id ORDER BY c.row_no, c.col_no) = 1
)
SELECT delivery_id, feed_id, report_label, report_date
FROM deliveries JOIN feeds USING (feed_id) LEFT JOIN chosen USING (delivery_id)
WHERE kind = 'rail'
