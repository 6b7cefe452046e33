WITH $new_products
SELECT *, false AS inserted FROM dim_products
UNION ALL SELECT * EXCLUDE (row_seq), true FROM new_products
