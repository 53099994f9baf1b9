SELECT * FROM product_versions WHERE age = 1 AND _is_deleted IS NOT TRUE
