SELECT order_id, 'assigned_before_created' AS rule, date_diff('microsecond', created_ts, assigned_ts) / 60000000.0 AS minutes FROM delivery_orders WHERE assigned_ts < created_ts
UNION ALL
SELECT order_id, 'picked_up_before_assigned' AS rule, date_diff('microsecond', assigned_ts, picked_up_ts) / 60000000.0 AS minutes FROM delivery_orders WHERE picked_up_ts < assigned_ts
UNION ALL
SELECT order_id, 'delivered_before_picked_up' AS rule, date_diff('microsecond', picked_up_ts, delivered_ts) / 60000000.0 AS minutes FROM delivery_orders WHERE delivered_ts < picked_up_ts
UNION ALL
SELECT order_id, 'delivered_before_created' AS rule, date_diff('microsecond', created_ts, delivered_ts) / 60000000.0 AS minutes FROM delivery_orders WHERE delivered_ts < created_ts
UNION ALL
SELECT order_id, 'canceled_before_created' AS rule, date_diff('microsecond', created_ts, canceled_ts) / 60000000.0 AS minutes FROM delivery_orders WHERE canceled_ts < created_ts
