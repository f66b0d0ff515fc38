"""DataFrame transformations that report on requests, grants, replies and logs."""
