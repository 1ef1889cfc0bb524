WITH cost AS (
    SELECT *, CASE WHEN market ILIKE '%dallas%' THEN 'Dallas' WHEN market ILIKE '%irvine%' THEN 'Irvine'
        WHEN market ILIKE '%london%' THEN 'London' ELSE 'Not Specified' END AS city
    FROM spend
), allocated AS (
    SELECT
        'marketing spend' AS measure, campaign_date AS funnel_date, campaign_date AS cohort_date, 1 AS true_paid,
        NULL AS unit, city, region, cost.product AS product_orig, s.product,
        CASE s.product WHEN 'Team' THEN team WHEN 'Share' THEN "share" ELSE meet END AS value
    FROM cost LEFT JOIN {{places}} USING (city), {{default_split}} s
    UNION ALL
    SELECT
        'web_traffic', dau_date, cohort_date, true_paid, unit, city, region, product_orig, product,
        CASE WHEN product_orig IN ('Team', 'Share', 'Meet') THEN if(product_orig = product, visitors, 0)
            WHEN coalesce(product_orig, 'Not Specified') = 'Not Specified' THEN visitors * weight END
    FROM {{traffic_counts}}, {{default_split}}
    UNION ALL
    SELECT
        measure, funnel_date, cohort_date, true_paid, unit, city, region, product_orig, product,
        CASE WHEN product_orig IN ('Team', 'Share', 'Meet') THEN if(product_orig = product, amount, 0)
            WHEN measure != 'deal_revenue' OR product_orig = 'Not Specified' THEN round(amount * weight, 4)
            WHEN product_orig ILIKE '%team%' THEN if(product = 'Team', amount, 0)
            WHEN product_orig ILIKE '%meet%' THEN if(product = 'Meet', amount, 0)
            WHEN product_orig ILIKE '%share%' THEN if(product = 'Share', amount, 0) END
    FROM {{crm_events}}, {{default_split}}
)
SELECT
    funnel_date,
    CAST(date_trunc('week', funnel_date) AS DATE) AS funnel_week,
    CAST(date_trunc('month', funnel_date) AS DATE) AS funnel_month,
    CAST(date_trunc('quarter', funnel_date) AS DATE) AS funnel_quarter,
    CAST(day(funnel_date) AS INTEGER) AS funnel_mtd,
    CAST(funnel_date - funnel_quarter + 1 AS INTEGER) AS funnel_qtd,
    CAST(isodow(funnel_date) AS INTEGER) AS funnel_wtd,
    true_paid,
    coalesce(unit, 'Not Specified') AS unit,
    coalesce(city, 'Not Specified') AS city,
    coalesce(region, 'Not Specified') AS region,
    coalesce(product_orig, 'Not Specified') AS product_orig,
    product, CAST(value AS DECIMAL(20, 4)) AS value, measure, cohort_date,
    CAST(date_trunc('week', cohort_date) AS DATE) AS cohort_week,
    CAST(date_trunc('month', cohort_date) AS DATE) AS cohort_month,
    CAST(date_trunc('quarter', cohort_date) AS DATE) AS cohort_quarter
FROM allocated
