"""End-to-end jobs. Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame (jobs that write also take or derive an output folder)."""
