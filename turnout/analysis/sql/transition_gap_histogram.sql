WITH fractions AS (
    SELECT pattern AS series, 40 AS bins, gap_days AS part, 1 AS whole FROM ${visit_transitions}
)
SELECT series AS pattern, bin, lo, hi, members AS pairs, median_gap_days
FROM ${equal_width_bins}
JOIN (SELECT series, median(part) AS median_gap_days FROM fractions GROUP BY ALL) USING (series)
