SELECT DISTINCT * FROM lead_snapshots
