WITH compared AS (
    SELECT 'two_visits' AS study, * FROM ${two_visit_changes}
    UNION ALL BY NAME
    SELECT 'long_gap' AS study, * FROM ${visit_transitions}
)
SELECT study, pattern, count(patient_id) AS pairs, count(*) FILTER (any_change) AS changed,
       pairs - changed AS unchanged,
       round_even(1000 * changed / nullif(pairs, 0), 0) / 10 AS changed_pct,
       if(study = 'two_visits', count(nullif(diff_age, 0)), NULL) AS age_changes,
       count(nullif(diff_low_income, 0)) AS low_income_changes,
       count(nullif(diff_hypertension, 0)) AS hypertension_changes,
       count(nullif(diff_diabetes, 0)) AS diabetes_changes,
       count(nullif(diff_substance_use_disorder, 0)) AS substance_use_disorder_changes,
       count(nullif(diff_disability, 0)) AS disability_changes
FROM (VALUES ('two_visits', 'show_noshow'), ('two_visits', 'show_show'),
             ('long_gap', 'noshow_show'), ('long_gap', 'show_show')) AS studies(study, pattern)
LEFT JOIN compared USING (study, pattern)
GROUP BY study, pattern
