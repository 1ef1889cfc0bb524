SELECT product, count(*) AS row_count, replace(product, 'Acme ', '') AS product_orig FROM contacts GROUP BY product
