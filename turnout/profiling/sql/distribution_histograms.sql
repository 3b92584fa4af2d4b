WITH fractions AS (
    SELECT unnest(['lead_days', 'lead_hours', 'age', 'age_clipped']) AS series,
           unnest([90, 60, 50, 61]) AS bins,
           unnest([if(lead_days BETWEEN -5 AND 180, round(lead_days * 100)::BIGINT, NULL),
               lead_micros,
                   age, if(age IS NULL, NULL, least(greatest(age, -5), 120))]) AS part,
           unnest([100, 3600000000, 1, 1])::HUGEINT AS whole
    FROM ${raw_with_leads}
)
SELECT series AS measure, bin, lo, hi, members AS row_count FROM ${equal_width_bins}
