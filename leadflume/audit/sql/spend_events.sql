SELECT
    'marketing spend' AS measure, campaign_date AS funnel_date, campaign_date AS cohort_date, 1 AS true_paid,
    'Not Specified' AS unit, city, region, product AS product_orig,
    CAST(coalesce(team, 0) + coalesce("share", 0) + coalesce(meet, 0) AS DECIMAL(20, 4)) AS amount,
    team AS "Team", "share" AS "Share", meet AS "Meet"
FROM {{spend_with_region}}
