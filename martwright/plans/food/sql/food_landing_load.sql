SELECT feed, src_file, loaded_at AS ingested_at, f AS fields FROM food_records
