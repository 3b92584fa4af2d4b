SELECT patient_id, pattern, COLUMNS('^diff_'),
       condition_changed OR coalesce(diff_age <> 0, false) AS any_change
FROM ${consecutive_visits}
WHERE visits = 2 AND pattern IN ('show_noshow', 'show_show')
