SELECT check_name, row_count, if(row_count > 0, 'FLAG', 'OK') AS status
FROM (
    SELECT count(*) FILTER (lead_days < 0) AS negative_lead, count(*) FILTER (age = 0) AS age_zero,
           count(*) FILTER (age < 0) AS age_negative, count(*) FILTER (age > 110) AS age_over_110,
           count(*) FILTER (disability > 1) AS disability_over_1,
           count(*) - count(DISTINCT appointment_id) AS duplicate_ids
    FROM ${raw_with_leads}
) UNPIVOT (row_count FOR check_name IN (COLUMNS(*)))
