-- uses: landed_records
SELECT response_id, pos, endpoint, run_ts, id, coalesce(len(entries), 0)::INT AS field_entries
FROM landed_records
