-- Every workbook cell read as a report date.
SELECT delivery_id, sheet, row_no, col_no, report_date FROM cell_dates
