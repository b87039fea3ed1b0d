"""Jobs: each takes ``(spark, root)``, where ``root`` holds the warehouse tables, and returns a DataFrame."""
