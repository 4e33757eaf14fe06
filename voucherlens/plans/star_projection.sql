SELECT * FROM ranked_profiles
