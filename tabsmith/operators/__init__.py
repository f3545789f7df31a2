"""DataFrame -> DataFrame operators: preparation, profiling, tiles, models, metrics."""
