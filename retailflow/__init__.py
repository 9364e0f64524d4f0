"""retailflow: a retail data warehouse on Spark DataFrames.

Profiles landed retail tables, reports anomalies, cleans them into a staging
layer, builds a star schema, reconciles demand against stock, keeps the layers
current from change feeds (batch or Structured Streaming) and masks personal
data by reader role.  Every operator is a DataFrame -> DataFrame function built
from Spark's own expressions.
"""

__version__ = "0.1.0"
