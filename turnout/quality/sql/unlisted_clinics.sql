WITH used AS (
    SELECT clinic, count(*) AS row_count,
           min(timezone('UTC', scheduled_day)::DATE) AS first_booked,
           max(timezone('UTC', scheduled_day)::DATE) AS last_booked
    FROM appointments_raw ANTI JOIN clinic_sites USING (clinic)
    WHERE clinic IS NOT NULL
    GROUP BY clinic
)
SELECT *, (SELECT if(count(*) = 1, min(site.clinic), NULL) FROM clinic_sites AS site
           WHERE nfc_normalize(lower(trim(site.clinic, ' ')))
               = nfc_normalize(lower(trim(used.clinic, ' ')))) AS likely_site
FROM used
