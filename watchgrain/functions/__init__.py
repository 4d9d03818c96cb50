"""Column expressions shared by the batch and streaming jobs. Nothing here triggers a Spark job."""
