-- uses: landed_leads
SELECT response_id, pos, id, model, plate, dailyrate, client_name, license, rental_start, rental_end
FROM landed_leads
