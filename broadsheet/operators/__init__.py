"""DataFrame transformations shared by the jobs and named queries."""
