"""DataFrame operators the reports are composed of: preparation, grouped
statistics, ranking, reshaping, data-quality checks and sketches."""
