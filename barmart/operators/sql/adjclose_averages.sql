SELECT * FROM adjclose_means
