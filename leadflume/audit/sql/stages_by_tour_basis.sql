SELECT
    CAST(list_position(['web_traffic', 'leads', 'opptys', 'tour_' || tour_basis, 'won'], measure) AS INTEGER)
        AS stage_order,
    measure AS stage, total, tour_basis
FROM {{totals_by_date_basis}}, (VALUES ('scheduled'), ('created')) AS bases(tour_basis)
WHERE date_basis = 'event' AND stage_order > 0
