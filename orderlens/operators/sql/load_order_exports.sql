WITH r AS (
  SELECT export_file, line_no, exported_ts, len(f) AS n,
    nullif(f[1], '') AS r_order_id,
    nullif(f[2], '') AS r_user_id,
    nullif(f[3], '') AS r_restaurant_id,
    nullif(f[4], '') AS r_created_ts,
    nullif(f[5], '') AS r_assigned_ts,
    nullif(f[6], '') AS r_picked_up_ts,
    nullif(f[7], '') AS r_delivered_ts,
    nullif(f[8], '') AS r_canceled_ts,
    nullif(f[9], '') AS r_status,
    nullif(f[10], '') AS r_cancel_reason,
    nullif(f[11], '') AS r_total_amount,
    nullif(f[12], '') AS r_delivery_fee,
    nullif(f[13], '') AS r_promo_discount,
    nullif(f[14], '') AS r_updated_ts
  FROM (SELECT export_file, line_no, exported_ts, string_split(line, ',') AS f FROM order_exports)),
t AS (
  SELECT export_file, line_no, exported_ts, n, r_order_id, r_user_id, r_restaurant_id, r_created_ts, r_assigned_ts, r_picked_up_ts, r_delivered_ts, r_canceled_ts, r_status, r_cancel_reason, r_total_amount, r_delivery_fee, r_promo_discount, r_updated_ts,
    CASE WHEN regexp_full_match(r_order_id, '[+-]?[0-9]+') THEN TRY_CAST(r_order_id AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(r_user_id, '[+-]?[0-9]+') THEN TRY_CAST(r_user_id AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(r_restaurant_id, '[+-]?[0-9]+') THEN TRY_CAST(r_restaurant_id AS BIGINT) END AS restaurant_id,
    CASE WHEN regexp_full_match(r_created_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(r_created_ts, '%Y-%m-%d %H:%M:%S') END AS created_ts,
    CASE WHEN regexp_full_match(r_assigned_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(r_assigned_ts, '%Y-%m-%d %H:%M:%S') END AS assigned_ts,
    CASE WHEN regexp_full_match(r_picked_up_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(r_picked_up_ts, '%Y-%m-%d %H:%M:%S') END AS picked_up_ts,
    CASE WHEN regexp_full_match(r_delivered_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(r_delivered_ts, '%Y-%m-%d %H:%M:%S') END AS delivered_ts,
    CASE WHEN regexp_full_match(r_canceled_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(r_canceled_ts, '%Y-%m-%d %H:%M:%S') END AS canceled_ts,
    CASE WHEN r_status IN ('delivered', 'canceled', 'created', 'assigned', 'picked_up') THEN r_status END AS status,
    r_cancel_reason AS cancel_reason,
    CASE WHEN regexp_full_match(r_total_amount, '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN TRY_CAST(r_total_amount AS DECIMAL(12,2)) END AS total_amount,
    CASE WHEN regexp_full_match(r_delivery_fee, '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN TRY_CAST(r_delivery_fee AS DECIMAL(12,2)) END AS delivery_fee,
    CASE WHEN regexp_full_match(r_promo_discount, '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN TRY_CAST(r_promo_discount AS DECIMAL(12,2)) END AS promo_discount,
    CASE WHEN regexp_full_match(r_updated_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(r_updated_ts, '%Y-%m-%d %H:%M:%S') END AS updated_ts
  FROM r),
v AS (SELECT export_file, line_no, exported_ts, order_id, user_id, restaurant_id, created_ts, assigned_ts, picked_up_ts, delivered_ts, canceled_ts, status, cancel_reason, total_amount, delivery_fee, promo_discount, updated_ts FROM t WHERE n = 14 AND r_order_id IS NOT NULL AND r_created_ts IS NOT NULL AND r_status IS NOT NULL AND r_total_amount IS NOT NULL AND r_delivery_fee IS NOT NULL AND r_updated_ts IS NOT NULL AND (r_order_id IS NULL OR order_id IS NOT NULL) AND (r_user_id IS NULL OR user_id IS NOT NULL) AND (r_restaurant_id IS NULL OR restaurant_id IS NOT NULL) AND (r_created_ts IS NULL OR created_ts IS NOT NULL) AND (r_assigned_ts IS NULL OR assigned_ts IS NOT NULL) AND (r_picked_up_ts IS NULL OR picked_up_ts IS NOT NULL) AND (r_delivered_ts IS NULL OR delivered_ts IS NOT NULL) AND (r_canceled_ts IS NULL OR canceled_ts IS NOT NULL) AND (r_status IS NULL OR status IS NOT NULL) AND (r_total_amount IS NULL OR total_amount IS NOT NULL) AND (r_delivery_fee IS NULL OR delivery_fee IS NOT NULL) AND (r_promo_discount IS NULL OR promo_discount IS NOT NULL) AND (r_updated_ts IS NULL OR updated_ts IS NOT NULL))
SELECT * FROM v
