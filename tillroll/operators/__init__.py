"""DataFrame → DataFrame transformations of the pipeline and its reports."""
