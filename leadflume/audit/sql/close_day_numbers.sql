SELECT
    close_date, count(*) AS row_count,
    CAST(isodow(close_date) AS INTEGER) AS day_of_week, CAST(day(close_date) AS INTEGER) AS day_of_month,
    CAST(datediff('day', date_trunc('quarter', close_date), close_date) + 1 AS INTEGER) AS day_of_quarter
FROM deals
GROUP BY close_date
