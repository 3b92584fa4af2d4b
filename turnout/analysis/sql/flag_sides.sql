WITH cells AS (
    SELECT flag, missed, outcome, value = 0 AS absent,
           value = 1 OR (flag = 'disability' AND value > 0) AS present
    FROM ${raw_with_leads} UNPIVOT (value FOR flag IN (
        low_income, hypertension, diabetes, substance_use_disorder, disability, sms_reminder))
)
FROM unnest(['low_income', 'hypertension', 'diabetes', 'substance_use_disorder', 'disability',
             'sms_reminder']) AS flags(flag)
LEFT JOIN cells USING (flag)
