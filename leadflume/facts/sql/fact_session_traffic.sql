SELECT
    visit_date AS funnel_date,
    CAST(date_trunc('week', visit_date) AS DATE) AS funnel_week,
    CAST(date_trunc('month', visit_date) AS DATE) AS funnel_month,
    CAST(date_trunc('quarter', visit_date) AS DATE) AS funnel_quarter,
    CAST(day(visit_date) AS INTEGER) AS funnel_mtd,
    CAST(visit_date - funnel_quarter + 1 AS INTEGER) AS funnel_qtd,
    CAST(isodow(visit_date) AS INTEGER) AS funnel_wtd,
    if(regexp_matches(lower(medium), 'cpc|ppc|paid'), 1, 0) AS true_paid,
    'Not Specified' AS unit, city, coalesce(region, 'Not Specified') AS region,
    CASE WHEN campaign ILIKE '%team%' THEN 'Team' WHEN campaign ILIKE '%share%' THEN 'Share'
        WHEN campaign ILIKE '%meet%' THEN 'Meet' ELSE 'Not Specified' END AS product_orig,
    product,
    CAST(visits * CASE product_orig WHEN product THEN 1 WHEN 'Not Specified' THEN weight ELSE 0 END AS DECIMAL(20, 4))
        AS value,
    'web_traffic' AS measure,
    visit_date AS cohort_date, funnel_week AS cohort_week, funnel_month AS cohort_month,
    funnel_quarter AS cohort_quarter
FROM {{session_market_allocation}} LEFT JOIN {{places}} USING (city), {{default_split}}
WHERE continent IN ('Americas', 'Europe', '(not set)') AND coalesce(campaign, '') NOT ILIKE '%uk-%'
