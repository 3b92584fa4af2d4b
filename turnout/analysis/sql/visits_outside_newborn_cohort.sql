FROM appointments_raw EXCEPT ALL FROM ${newborn_cohort_visits}
