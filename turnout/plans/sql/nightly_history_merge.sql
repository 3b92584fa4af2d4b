-- Every night's current versions are stacked, with the night's number in place of the appointment
-- id, so that the mart's rules are applied to all of them at once.
WITH seen AS (
    FROM ${nights} JOIN appointment_changes ON load_date <= sees
), fresh AS (
    SELECT night, max(load_date) AS last_load FROM seen GROUP BY night, run_date
    HAVING epoch(run_date) + 30 * 3600 - epoch(max(updated_at)) <= 25 * 3600
), runs AS (
    SELECT *, max(last_load) OVER (ORDER BY night) AS merged_to
    FROM ${nights} LEFT JOIN fresh USING (night)
), versions AS (
    SELECT night, appointments_raw.*, false AS is_deleted FROM runs, appointments_raw
    UNION ALL BY NAME
    SELECT night, appointment_changes.*
    FROM runs JOIN appointment_changes ON load_date <= merged_to
    WHERE load_date IN (SELECT load_date FROM ${accepted_range_gate} WHERE status = 'passed')
), standing AS (
    SELECT DISTINCT ON (night, appointment_id) * FROM versions
    ORDER BY night, appointment_id, updated_at DESC NULLS LAST, change_id DESC
), marts AS MATERIALIZED (
    WITH appointments_raw AS (
        SELECT * REPLACE (night AS appointment_id) FROM standing WHERE NOT is_deleted
    )
    SELECT appointment_id AS night, * FROM ${appointments_mart}
), weeks AS (
    SELECT night, date_trunc('week', timezone('UTC', appointment_at))::DATE AS monday,
           count(*) AS visits, count(*) FILTER (no_show) AS missed
    FROM marts GROUP BY ALL
), drifts AS (
    SELECT night
    FROM weeks AS this JOIN weeks AS last USING (night)
    WHERE this.monday = last.monday + 7 AND 3 * this.visits * last.visits
        < 100 * abs(this.missed * last.visits - last.missed * this.visits)
), sizes AS (
    SELECT night, count(marts.night) AS mart_rows, count(*) FILTER (no_show) AS no_shows,
           count(DISTINCT patient_id) AS patients,
           count(DISTINCT [clinic_name]) FILTER (marts.night NOTNULL) AS clinics
    FROM runs LEFT JOIN marts USING (night) GROUP BY night
), findings AS (
    SELECT night,
           (SELECT count(*) FROM ${accepted_range_gate}
            WHERE status = 'blocked' AND load_date <= last_load) AS blocked_loads,
           (SELECT count(*) FROM ${load_volume_anomaly}
            WHERE anomalous AND load_date <= last_load) AS low_volume_days,
           (SELECT count(*) FROM drifts WHERE drifts.night = fresh.night) AS drifted_weeks
    FROM fresh
)
SELECT run_date, if(last_load IS NULL, 'stale', 'published') AS status,
       findings.* EXCLUDE (night), sizes.* EXCLUDE (night)
FROM runs LEFT JOIN findings USING (night) JOIN sizes USING (night)
