WITH fractions AS (
    SELECT unnest(['volume', 'no_show_rate']) AS series, unnest([30, 20]) AS bins,
           unnest([appointments, no_shows]) AS part, unnest([1, outcomes]) AS whole
    FROM ${clinic_volumes}
)
SELECT series AS measure, bin, lo, hi, members AS clinics FROM ${equal_width_bins}
