SELECT unnest(['age_low', 'age_high', 'height_low', 'height_high', 'weight_low', 'weight_high',
               'ap_hi_low', 'ap_hi_high', 'ap_lo_low', 'ap_lo_high', 'pressure_order']) AS rule_name
