SELECT * FROM {{ranked_candidates}} WHERE rank <= 5
