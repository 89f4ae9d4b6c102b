WITH months AS (
    SELECT asset_id, month, (month || '-01')::DATE AS day, total_output_kwh AS kwh FROM ($monthly_asset_metrics)
)
SELECT this.asset_id, this.month, this.kwh AS output_kwh,
       max(other.kwh) FILTER (other.day = this.day - INTERVAL 1 MONTH) AS previous_month_kwh,
       max(other.kwh) FILTER (other.day = this.day - INTERVAL 1 YEAR) AS previous_year_kwh,
       fsum(other.kwh) FILTER (other.day <= this.day AND year(other.day) = year(this.day)) AS year_to_date_kwh
FROM months this JOIN months other USING (asset_id)
GROUP BY ALL
