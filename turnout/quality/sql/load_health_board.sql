SELECT load_date, volume.row_count, fresh.status AS freshness, anomalous AS low_volume,
       coalesce(verdict.status, 'no load') AS gate,
       freshness = 'pass' AND NOT low_volume AND gate = 'passed' AS healthy
FROM ${load_volume_anomaly} AS volume
JOIN ${source_freshness} AS fresh USING (load_date)
LEFT JOIN ${accepted_range_gate} AS verdict USING (load_date)
