SELECT count(*) AS users_cnt FROM app_users
