-- Products with a whole cell equal to 'Meat', numbers compared as plain text.
SELECT * FROM product_master
WHERE coalesce(product_id::VARCHAR = 'Meat', false) OR coalesce(product_name = 'Meat', false)
    OR coalesce(product_category = 'Meat', false) OR coalesce(price::VARCHAR = 'Meat', false)
