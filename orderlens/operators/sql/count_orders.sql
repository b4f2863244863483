SELECT count(*) AS orders_cnt FROM delivery_orders
