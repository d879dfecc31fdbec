SELECT DISTINCT uid, mid, rating, time FROM ratings
