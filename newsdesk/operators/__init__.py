"""DataFrame transformations shared by the batch jobs, streaming jobs and reports."""
