valid_products AS (
    SELECT * FROM incoming_products WHERE product_code IS NOT NULL AND coalesce(length(product_name), 0) <= 100
),
new_products AS (
    SELECT * FROM valid_products ANTI JOIN dim_products USING (product_code)
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY product_code)
)
