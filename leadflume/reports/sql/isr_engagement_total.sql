SELECT CAST(coalesce(sum(engagements), 0) AS BIGINT) AS engagements FROM {{isr_engagement_trend}}
