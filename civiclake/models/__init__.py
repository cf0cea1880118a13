"""Machine learning jobs built on Spark MLlib."""
