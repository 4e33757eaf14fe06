SELECT * FROM latest_profiles
