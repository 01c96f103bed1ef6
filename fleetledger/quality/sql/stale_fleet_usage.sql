-- uses: fact_fleet_usage_upsert, fact_fleet_usage_day
SELECT usage_date, car_id, coalesce(stored.rentals_cnt, 0) AS stored_rentals,
       coalesce(actual.rentals_cnt, 0) AS actual_rentals
FROM fact_fleet_usage_upsert stored FULL JOIN fact_fleet_usage_day actual USING (usage_date, car_id)
WHERE stored_rentals <> actual_rentals
