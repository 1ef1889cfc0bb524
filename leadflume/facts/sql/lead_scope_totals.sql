WITH judged AS (
    SELECT
        measure, CAST(date_trunc('month', cohort_date) AS DATE) AS cohort_month,
        CASE WHEN measure != 'deal_revenue' OR regexp_matches(lower(product_orig), 'team|share|meet') THEN amount
            WHEN product_orig = 'Not Specified' THEN 2 * round(amount * 0.4, 4) + round(amount * 0.2, 4) END AS value,
        location IN ('US_Dallas_01', 'US_Irvine_01', 'UK_London_01', 'UK_London_02', 'UK_London_03')
            AND coalesce(acquisition_source, '') NOT ILIKE '%outreach%'
            AND (measure IN ('opptys', 'won', 'deal_revenue')
                OR stated_product IN ('Acme Team', 'Acme Share', 'Acme Meet', 'Not Specified')) AS in_scope
    FROM {{crm_events}}
)
SELECT
    measure, cohort_month,
    CAST(coalesce(sum(value), 0) AS DECIMAL(20, 4)) AS total,
    CAST(coalesce(sum(value) FILTER (in_scope), 0) AS DECIMAL(20, 4)) AS scoped_total
FROM judged
GROUP BY ALL
