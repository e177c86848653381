WITH clean AS {clean_rows}
SELECT new.* EXCLUDE (clinic_id),
       (new.age_years <> old.age_years)::INT + (new.height <> old.height)::INT + (new.weight <> old.weight)::INT
           + (new.ap_hi <> old.ap_hi)::INT + (new.ap_lo <> old.ap_lo)::INT AS clipped_count
FROM {clipped} AS new JOIN clean AS old USING (id)
