SELECT area_code, rl, rr, factor FROM overlap_factors
