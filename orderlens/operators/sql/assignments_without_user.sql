SELECT a.user_id, a.ab_group FROM ab_assignments AS a
WHERE a.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM app_users AS u WHERE u.user_id = a.user_id)
