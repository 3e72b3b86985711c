SELECT * FROM state_rates
