-- uses: live_rentals
SELECT a.id AS lead_id_a, b.id AS lead_id_b, a.plate,
       greatest(a.rental_start, b.rental_start) AS overlap_start,
       least(a.rental_end, b.rental_end) AS overlap_end,
       (a.license = b.license AND a.license <> '') IS TRUE AS same_license
FROM live_rentals a JOIN live_rentals b
  ON a.plate = b.plate AND a.id < b.id AND a.rental_start < b.rental_end AND b.rental_start < a.rental_end
WHERE a.plate <> ''
