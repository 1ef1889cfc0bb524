SELECT funnel_date, city, amount, product, value
FROM {{spend_events}} UNPIVOT INCLUDE NULLS (value FOR product IN ("Team", "Share", "Meet"))
