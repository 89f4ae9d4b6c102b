SELECT * FROM ($sensor_monthly)
