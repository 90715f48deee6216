SELECT * EXCLUDE (kind, row_no), 'other_' || row_no AS slot
FROM {trace.other_queue}
WHERE row_no <= 2
