"""Weekly pipeline: aggregate delivered JSON files into hourly tables, then join them into one CSV."""
