SELECT * FROM rebuilt_fact
