SELECT
    * EXCLUDE (stated_product, location, acquisition_source),
    if(product_orig IN ('Team', 'Share', 'Meet'), product_orig, 'Not Specified') AS credit
FROM {{crm_events}}
WHERE measure = 'leads'
