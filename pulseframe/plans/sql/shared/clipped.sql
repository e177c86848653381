-- The rows of `clean`, clipped to their own fences.
SELECT * EXCLUDE (a, h, w, s, d) REPLACE (
    least(greatest(age_years, a[1] - 1.5 * (a[2] - a[1])), a[2] + 1.5 * (a[2] - a[1])) AS age_years,
    least(greatest(height, h[1] - 1.5 * (h[2] - h[1])), h[2] + 1.5 * (h[2] - h[1])) AS height,
    least(greatest(weight, w[1] - 1.5 * (w[2] - w[1])), w[2] + 1.5 * (w[2] - w[1])) AS weight,
    least(greatest(ap_hi, s[1] - 1.5 * (s[2] - s[1])), s[2] + 1.5 * (s[2] - s[1])) AS ap_hi,
    least(greatest(ap_lo, d[1] - 1.5 * (d[2] - d[1])), d[2] + 1.5 * (d[2] - d[1])) AS ap_lo
)
FROM (
    SELECT *,
           (SELECT quantile_cont(age_years, [0.25, 0.75]) FROM clean) AS a,
           (SELECT quantile_cont(height, [0.25, 0.75]) FROM clean) AS h,
           (SELECT quantile_cont(weight, [0.25, 0.75]) FROM clean) AS w,
           (SELECT quantile_cont(ap_hi, [0.25, 0.75]) FROM clean) AS s,
           (SELECT quantile_cont(ap_lo, [0.25, 0.75]) FROM clean) AS d
    FROM clean
)
