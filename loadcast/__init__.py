"""loadcast: electricity-demand analytics on Spark DataFrames.

Decode and clean demand, weather and carbon-intensity feeds; build calendar,
weather, lag and rolling-window features over many time series; train, compare
and store regression models with Spark MLlib; publish predictions and report
tables to files or streams.
"""

__version__ = "0.1.0"
