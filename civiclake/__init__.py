"""A bronze, silver and gold lakehouse for public-sector performance data, on open-source Spark."""
