"""Named jobs. Each takes ``(spark, tables_dir)``, reads the feed tables stored there and
returns a DataFrame; streaming jobs run their query on the stored feeds to the end of the
input and return the sink they wrote."""
