"""DataFrame transformations shared by the streaming jobs, the batch jobs and the reports."""
