-- uses: current_leads
SELECT * FROM current_leads WHERE rental_end > rental_start AND status_id IS DISTINCT FROM 902
