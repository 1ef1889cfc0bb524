SELECT
    dau_date, count(*) AS row_count, CAST(date_trunc('week', dau_date) AS DATE) AS dau_week,
    CAST(date_trunc('month', dau_date) AS DATE) AS dau_month,
    CAST(date_trunc('quarter', dau_date) AS DATE) AS dau_quarter
FROM visits
GROUP BY dau_date
