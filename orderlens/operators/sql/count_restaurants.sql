SELECT count(*) AS restaurants_cnt FROM restaurants
