"""Portfolio analytics and data quality checks that share business rules with the reports."""
