SELECT entity, 'bronze_' || entity || '_raw' AS table_name, business_columns,
    business_columns[1] AS id_column,
    ['_op_type', '_is_deleted', '_source_system', '_topic_name', '_ingestion_time', '_load_date',
        '_row_hash'] || business_columns AS all_columns
FROM (VALUES
    ('customer', ['customer_id', 'date', 'full_name', 'name_id', 'place_of_birth', 'date_of_birth',
        'gender', 'email', 'phone', 'address', 'city', 'postal_code', 'registration']),
    ('orders', ['order_id', 'date', 'customer_id', 'shipping_id', 'payment_id', 'product_id',
        'quantity', 'item_price', 'subtotal', 'discount', 'total_amount']),
    ('payments', ['payment_id', 'date', 'order_id', 'payment_method', 'payment_status', 'amount']),
    ('product', ['product_id', 'date', 'product_name', 'category', 'brand', 'base_price']),
    ('shipping', ['shipping_id', 'date', 'courier', 'pick_up', 'delivery', 'shipping_status',
        'shipping_cost'])
) AS t(entity, business_columns)
