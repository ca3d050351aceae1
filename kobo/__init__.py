"""kobo: sales analytics on Spark.

Reads the sheets of a food and consumer-goods distribution business (transactions, monthly
targets, products, distributors, salespersons, calendar), cleans and types them into a star
schema, publishes raw tables, staging views and marts, and answers business, data-quality and
analytics questions as DataFrame plans that Catalyst optimizes.

Layout:
    kobo.sources    reading sheets, workbooks, catalog tables and JDBC targets
    kobo.functions  column expressions (header rule, flag parsing, money, calendar)
    kobo.operators  reusable DataFrame transformations (cleaning, staging, versions, ranking)
    kobo.plans      the queries and jobs, each a function of (spark, tables_dir)
    kobo.streaming  Structured Streaming jobs over export rows
"""

__version__ = "0.1.0"
