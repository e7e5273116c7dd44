"""DataFrame transforms shared by batch jobs, streams and reports."""
