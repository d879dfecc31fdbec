SELECT DISTINCT uid, gender, age, occupation, zip FROM users
