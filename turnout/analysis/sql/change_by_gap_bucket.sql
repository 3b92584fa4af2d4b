WITH transitions AS (FROM ${visit_transitions}), edges AS (
    SELECT DISTINCT pattern, unnest([30, 60, 90, 120, 180, 365, max(gap_days) + 1]) AS hi
    FROM transitions GROUP BY pattern
), buckets AS (
    SELECT *, lag(hi) OVER (PARTITION BY pattern ORDER BY hi) AS lo FROM edges
)
SELECT pattern, (lo + 1) || '–' || hi || 'd' AS gap_bucket, count(*) AS pairs,
       count(*) FILTER (any_change) AS changed,
       round_even(1000 * changed / pairs, 0) / 10 AS changed_pct
FROM transitions JOIN buckets USING (pattern)
WHERE lo < gap_days AND gap_days <= hi
GROUP BY pattern, lo, hi
