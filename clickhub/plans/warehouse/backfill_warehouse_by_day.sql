SELECT * EXCLUDE (stage) FROM daily_load_counts WHERE stage = 'all'
