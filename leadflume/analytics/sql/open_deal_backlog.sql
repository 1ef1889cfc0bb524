SELECT
    report_date, coalesce(city, 'Not Specified') AS city, count(*) AS open_deals,
    CAST(sum(coalesce(monthly_amount, 0)) AS DECIMAL(20, 4)) AS open_monthly_amount,
    avg(report_date - create_date) AS mean_age_days
FROM (
    SELECT *, CAST(unnest(generate_series(create_date, DATE '2025-02-12', INTERVAL 1 DAY)) AS DATE) AS report_date
    FROM deals WHERE acquisition_channel = 'Marketing'
)
WHERE coalesce(pipeline_stage, '') NOT IN ('Closed Won', 'Closed Lost') OR report_date < close_date
GROUP BY 1, 2
