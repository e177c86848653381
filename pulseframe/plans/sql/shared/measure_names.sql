SELECT unnest(['age_years', 'height', 'weight', 'ap_hi', 'ap_lo']) AS measure
