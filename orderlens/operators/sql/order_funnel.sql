WITH c AS (SELECT count(created_ts) AS cr, count(assigned_ts) AS asg, count(picked_up_ts) AS pk, count(delivered_ts) AS dl FROM delivery_orders)
SELECT cr AS created_orders, (CASE WHEN CAST(cr AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(asg AS HUGEINT)) * sign(CAST(cr AS HUGEINT)) * ((2 * abs(CAST(asg AS HUGEINT)) * 1000 + abs(CAST(cr AS HUGEINT))) // (2 * abs(CAST(cr AS HUGEINT)))) END)::DOUBLE / 1000 AS funnel_assigned_created, asg AS assigned_orders, (CASE WHEN CAST(asg AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(pk AS HUGEINT)) * sign(CAST(asg AS HUGEINT)) * ((2 * abs(CAST(pk AS HUGEINT)) * 1000 + abs(CAST(asg AS HUGEINT))) // (2 * abs(CAST(asg AS HUGEINT)))) END)::DOUBLE / 1000 AS funnel_picked_up_assigned, pk AS picked_up_orders, (CASE WHEN CAST(pk AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(dl AS HUGEINT)) * sign(CAST(pk AS HUGEINT)) * ((2 * abs(CAST(dl AS HUGEINT)) * 1000 + abs(CAST(pk AS HUGEINT))) // (2 * abs(CAST(pk AS HUGEINT)))) END)::DOUBLE / 1000 AS funnel_delivered_picked_up, dl AS delivered_orders FROM c
