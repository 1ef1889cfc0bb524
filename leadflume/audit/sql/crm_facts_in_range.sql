SELECT * FROM {{crm_facts}} WHERE cohort_date BETWEEN DATE '2024-02-13' AND DATE '2025-02-12'
