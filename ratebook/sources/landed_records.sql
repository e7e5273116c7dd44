-- The records of the landed exports, shaped like archived ones.
SELECT *, export_id || '/' || record_index AS record_id, timestamp '2025-02-22' AS run_ts
FROM @export_records
