-- Orders whose website does not sell their category, or that lack one though a site sells it.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
s AS (SELECT DISTINCT website, unnest(categories) AS category FROM site_catalogue),
f AS (SELECT order_id, product_category, ecommerce_website_name,
    CASE WHEN ecommerce_website_name IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM s WHERE s.website = o.ecommerce_website_name AND s.category = o.product_category)
        THEN 'wrong_site'
        WHEN ecommerce_website_name IS NULL AND EXISTS (SELECT 1 FROM s WHERE s.category = o.product_category)
        THEN 'missing_site' END AS problem
    FROM o)
SELECT * FROM f WHERE problem IS NOT NULL
