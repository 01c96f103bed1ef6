-- uses: loadable_leads
SELECT * FROM loadable_leads QUALIFY load_date = min(load_date) OVER (PARTITION BY id)
