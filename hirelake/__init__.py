"""hirelake: a recruiting-data warehouse built on Spark DataFrames.

Raw applicant-tracking exports (candidates, applications, interviews) are
landed as-is, cleaned in a staging layer, audited by data-quality checks,
modelled as a star schema and a per-application hiring mart, and reported as
monthly pipeline and hiring metrics.  Every step is a lazy function from
DataFrames to a DataFrame, so Spark's optimizer sees each job whole.
"""

__all__ = ["schemas"]
