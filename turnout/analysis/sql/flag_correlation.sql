WITH flags AS (FROM ${patient_flags}), observed AS (
    SELECT a.flag AS flag_a, b.flag AS flag_b, count(*) AS known, corr(a.value, b.value) AS pearson
    FROM flags AS a JOIN flags AS b USING (patient_id)
    GROUP BY ALL
)
SELECT flag_a, flag_b, coalesce(known, 0) AS patients, nullif(pearson, 'nan') AS correlation
FROM (SELECT flag AS flag_a, unnest(list(flag) OVER ()) AS flag_b FROM ${flag_names})
LEFT JOIN observed USING (flag_a, flag_b)
