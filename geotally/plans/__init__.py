"""Jobs: each takes a session and a folder of tables (plus parameters) and returns a DataFrame."""
