-- Each product's share of an event that names no single product.
SELECT * FROM (VALUES ('Team', 0.4), ('Share', 0.4), ('Meet', 0.2)) AS split(product, weight)
