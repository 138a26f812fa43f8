-- uses: form_history
SELECT entity_id,
       coalesce(max(place) FILTER (form_no = 1), 0) AS m1,
       coalesce(max(f.category_code) FILTER (form_no = 1), 0) AS m1_d,
       coalesce(max(place) FILTER (form_no = 2), 0) AS m2,
       coalesce(max(f.category_code) FILTER (form_no = 2), 0) AS m2_d,
       coalesce(max(place) FILTER (form_no = 3), 0) AS m3,
       coalesce(max(f.category_code) FILTER (form_no = 3), 0) AS m3_d,
       coalesce(max(place) FILTER (form_no = 4), 0) AS m4,
       coalesce(max(f.category_code) FILTER (form_no = 4), 0) AS m4_d,
       coalesce(max(place) FILTER (form_no = 5), 0) AS m5,
       coalesce(max(f.category_code) FILTER (form_no = 5), 0) AS m5_d,
       coalesce(max(place) FILTER (form_no = 6), 0) AS m6,
       coalesce(max(f.category_code) FILTER (form_no = 6), 0) AS m6_d,
       coalesce(max(place) FILTER (form_no = 7), 0) AS m7,
       coalesce(max(f.category_code) FILTER (form_no = 7), 0) AS m7_d,
       coalesce(max(place) FILTER (form_no = 8), 0) AS m8,
       coalesce(max(f.category_code) FILTER (form_no = 8), 0) AS m8_d,
       coalesce(max(place) FILTER (form_no = 9), 0) AS m9,
       coalesce(max(f.category_code) FILTER (form_no = 9), 0) AS m9_d
FROM roster_entries JOIN event_schedule USING (event_id) LEFT JOIN form_history f USING (entity_id)
GROUP BY entity_id
