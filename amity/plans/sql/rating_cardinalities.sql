SELECT count(DISTINCT uid) AS n_users, count(DISTINCT mid) AS n_items, count(*) AS n_rows FROM ratings
