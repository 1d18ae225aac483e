"""Runnable jobs.  Every job has the signature ``job(spark, data_dir)``: it reads
the project tables under ``data_dir``, runs the operators, writes whatever the
job persists below the session's shared output folder, and returns the result
as a DataFrame."""
