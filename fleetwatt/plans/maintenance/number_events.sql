SELECT *, printf('MNT-%04d', event_no) AS new_log_id
FROM (
    SELECT log_id, asset_id, date,
           row_number() OVER (ORDER BY asset_id NULLS LAST, date NULLS LAST, log_id) AS event_no
    FROM ($current_logs)
)
