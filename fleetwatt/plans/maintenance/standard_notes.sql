SELECT log_id, received_at, maintenance_type || ' work on ' || asset_id || ' — ' || asset_type AS standard_note
FROM maintenance_logs LEFT JOIN assets USING (asset_id)
