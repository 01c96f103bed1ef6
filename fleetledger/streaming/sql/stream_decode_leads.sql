-- uses: landed_leads
SELECT id, status_id, updated_at, plate, license, rental_start, rental_end, budget, response_id
FROM landed_leads
WHERE endpoint = 'leads_9877710' AND id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, response_id DESC, pos DESC) = 1
