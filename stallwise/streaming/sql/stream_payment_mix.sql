SELECT * FROM mart_payment_mix
