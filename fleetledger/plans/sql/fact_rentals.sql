-- uses: rentals_at_closes
SELECT * RENAME (run_ts AS load_date) FROM rentals_at_closes WHERE run_ts = '2025-09-01'
