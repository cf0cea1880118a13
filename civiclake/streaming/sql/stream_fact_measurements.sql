SELECT * FROM ${fact_performance_measurements}
