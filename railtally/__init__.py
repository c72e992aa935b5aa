"""railtally: daily rail ridership analytics and forecasting on Spark.

The library turns station-day ride counts and a stop list into daily rides per
line, labels the result for model training, and fits and scores seasonal
state-space models across many series in parallel. Every step is a function
from DataFrames to DataFrames; only the sources, sinks and jobs touch storage.
"""

__version__ = "0.1.0"
