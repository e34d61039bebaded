"""tidemark: an incremental star-schema warehouse loader and its reports, on Spark.

Three daily loads (customers, products, sales) move rows changed after a
high-water mark from the operational source through mirror and staging
tables into a star schema, and a set of reports, data-quality checks,
step-log analytics and streaming variants run over the result.  Every job
is a DataFrame plan; nothing but scalar marks and step timings passes
through the Spark driver.
"""
