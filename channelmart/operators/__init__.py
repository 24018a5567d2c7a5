"""DataFrame transformations. None publish output, but some write intermediate results to the shared directory."""
