SELECT measure, funnel_date, cohort_date, city, amount FROM {{crm_events}}
UNION ALL SELECT measure, funnel_date, cohort_date, city, amount FROM {{spend_events}}
UNION ALL SELECT 'web_traffic', dau_date, cohort_date, city, CAST(visitors AS DECIMAL(20, 4)) FROM {{traffic_counts}}
