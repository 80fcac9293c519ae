"""Column expressions for parsing, aggregation, scoring and classification. None of them triggers a Spark job."""
