SELECT * EXCLUDE (status), status AS flag_reason
FROM ($asset_status)
WHERE status <> 'OK'
ORDER BY ytd_efficiency_pct, asset_id
