SELECT 'table_profile' AS report, count(*) AS row_count, 14 AS column_count FROM ${table_profile}
UNION ALL SELECT 'patient_id_integrality', count(*), 6 FROM ${patient_id_integrality}
UNION ALL SELECT 'id_repair_collisions', count(*), 9 FROM ${id_repair_collisions}
UNION ALL SELECT 'visit_count_intervals', count(*), 3 FROM ${visit_count_intervals}
UNION ALL SELECT 'busiest_patient_history', count(*), 15 FROM ${busiest_patient_history}
UNION ALL SELECT 'attribute_change_summary', count(*), 12 FROM ${attribute_change_summary}
UNION ALL SELECT 'change_by_gap_bucket', count(*), 5 FROM ${change_by_gap_bucket}
UNION ALL SELECT 'transition_gap_histogram', count(*), 6 FROM ${transition_gap_histogram}
UNION ALL SELECT 'lead_sign_breakdown', count(*), 3 FROM ${lead_sign_breakdown}
UNION ALL SELECT 'negative_lead_rows', count(*), 9 FROM ${negative_lead_rows}
UNION ALL SELECT 'segment_vs_overall', count(*), 6 FROM ${segment_vs_overall}
UNION ALL SELECT 'negative_lead_crosstab', count(*), 4 FROM ${negative_lead_crosstab}
UNION ALL SELECT 'age_outlier_rows', count(*), 15 FROM ${age_outlier_rows}
UNION ALL SELECT 'newborn_cohort_comparison', count(*), 7 FROM ${newborn_cohort_comparison}
UNION ALL SELECT 'rate_by_clinic', count(*), 6 FROM ${rate_by_clinic}
UNION ALL SELECT 'negative_lead_by_clinic', count(*), 5 FROM ${negative_lead_by_clinic}
UNION ALL SELECT 'flag_prevalence_by_clinic', count(*), 7 FROM ${flag_prevalence_by_clinic}
UNION ALL SELECT 'flag_correlation', count(*), 4 FROM ${flag_correlation}
UNION ALL SELECT 'flag_prevalence', count(*), 4 FROM ${flag_prevalence}
UNION ALL SELECT 'burden_distribution', count(*), 3 FROM ${burden_distribution}
UNION ALL SELECT 'disability_segment_preview', count(*), 13 FROM ${disability_segment_preview}
UNION ALL SELECT 'rate_by_burden', count(*), 4 FROM ${rate_by_burden}
UNION ALL SELECT 'flag_lift', count(*), 5 FROM ${flag_lift}
UNION ALL SELECT 'disability_profile', count(*), 5 FROM ${disability_profile}
UNION ALL SELECT 'rate_by_sms', count(*), 5 FROM ${rate_by_sms}
UNION ALL SELECT 'rate_by_lead_bucket_sms', count(*), 9 FROM ${rate_by_lead_bucket_sms}
UNION ALL SELECT 'long_lead_tail', count(*), 4 FROM ${long_lead_tail}
