SELECT * FROM state_rollup
