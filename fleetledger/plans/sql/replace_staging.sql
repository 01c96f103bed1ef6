SELECT * FROM car_snapshots WHERE run_ts = (SELECT max(run_ts) FROM car_snapshots)
