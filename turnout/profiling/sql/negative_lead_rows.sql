SELECT appointment_id, patient_id, scheduled_day, appointment_day,
       lead_micros / 3600e6 AS lead_hours,
       clinic, no_show, sms_reminder, if(earlier_date, 'earlier_date', 'not_midnight') AS kind
FROM ${raw_with_leads}
WHERE lead_micros < 0 AND (earlier_date OR NOT at_midnight)
