"""tillroll: an e-commerce line-item pipeline built on Spark DataFrames.

Raw CSV exports are landed as a raw table, cleaned and keyed into a staging
view, and built into user, product and order tables reported in GBP. Declared
data-quality checks, history tables, monitoring metrics and marts sit on top.
Every step is a DataFrame transformation, so Catalyst plans the whole build.
"""

__version__ = "0.1.0"
