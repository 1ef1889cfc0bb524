SELECT * FROM {{crm_facts}} WHERE contains(product_orig, 'Team') AND regexp_matches(city, 'Dallas|London')
