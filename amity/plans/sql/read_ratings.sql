SELECT uid, mid, rating, time FROM ratings WHERE uid IS NOT NULL AND mid IS NOT NULL AND rating IS NOT NULL
