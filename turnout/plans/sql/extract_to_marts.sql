WITH appointments_raw AS MATERIALIZED ${load_raw_extract}
FROM ${no_show_by_lead_time}
