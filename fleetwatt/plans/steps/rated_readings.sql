-- Every reading with the number of alarm limits that it exceeds, and the label for that.
SELECT *,
       coalesce(vibration_mm > 2.5, false)::INT + coalesce(temperature_c > 70, false)::INT AS exceeded,
       ['Low Risk', 'Medium Risk', 'High Risk'][exceeded + 1] AS risk_level
FROM ($known_readings)
