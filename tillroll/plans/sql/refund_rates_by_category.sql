WITH m AS ({merged})
SELECT product_category, CAST(count(*) AS BIGINT) AS line_items,
       CAST(count_if(order_status = 'REFUNDED') AS BIGINT) AS refunded,
       CAST(count_if(order_status = 'CANCELLED') AS BIGINT) AS cancelled,
       count_if(order_status = 'REFUNDED') / count(*) AS refund_rate,
       count_if(order_status = 'CANCELLED') / count(*) AS cancel_rate
FROM m GROUP BY product_category
