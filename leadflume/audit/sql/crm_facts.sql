-- The facts of leads, opportunities, tours, wins and revenue.
SELECT * FROM {{fact_funnel}} WHERE measure NOT IN ('marketing spend', 'web_traffic')
