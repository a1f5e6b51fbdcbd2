-- Every ledger entry with its verdict.
SELECT * FROM deliveries JOIN (
    SELECT delivery_id, fatal, is_current FROM throughput_structure
    UNION ALL SELECT delivery_id, fatal, is_current FROM workbook_verdicts
) USING (delivery_id)
