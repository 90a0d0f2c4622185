"""Jobs: each function takes a SparkSession and the folder holding the input tables and
returns the job's result as a DataFrame. Jobs that produce files take ``out_dir`` and write
there only when it is given."""
