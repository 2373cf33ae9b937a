SELECT * FROM clean_records WHERE source = 'hotels'
