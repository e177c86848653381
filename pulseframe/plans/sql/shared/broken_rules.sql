SELECT *, list_filter([
    CASE WHEN age / 365 < 30 THEN 'age_low' WHEN age / 365 > 70 THEN 'age_high' END,
    CASE WHEN height < 140 THEN 'height_low' WHEN height > 200 THEN 'height_high' END,
    CASE WHEN weight < 40 THEN 'weight_low' WHEN weight > 150 AND NOT isnan(weight) THEN 'weight_high' END,
    CASE WHEN ap_hi < 80 THEN 'ap_hi_low' WHEN ap_hi > 200 THEN 'ap_hi_high' END,
    CASE WHEN ap_lo < 60 THEN 'ap_lo_low' WHEN ap_lo > 140 THEN 'ap_lo_high' END,
    CASE WHEN ap_hi <= ap_lo THEN 'pressure_order' END
], lambda name: name IS NOT NULL) AS broken_rules
FROM patients
