"""Build the wide snapshot from ingested API pages and report on fetch progress and failures."""
