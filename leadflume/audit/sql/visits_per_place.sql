SELECT *, (SELECT count(*) FROM visits v WHERE v.city = p.city) AS visit_rows FROM {{places}} p
