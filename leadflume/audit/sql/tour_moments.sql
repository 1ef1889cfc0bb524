SELECT
    contact_id, create_date,
    unnest(['tour_created', 'tour_scheduled']) AS measure, unnest([create_time, tour_time]) AS moment
FROM {{marketing_tours}}
