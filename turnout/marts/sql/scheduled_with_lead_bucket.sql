SELECT *,
       1 + len([edge FOR edge IN [0, 7, 30, 60] IF edge < lead_time_days]) AS bucket_number,
       ['Same day', '1–7 days', '8–30 days', '31–60 days', '60+ days'][bucket_number] AS bucket
FROM ${appointments_mart}
WHERE NOT same_day_appointment
