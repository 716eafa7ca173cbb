"""tallyspark: count time series and anomaly detection on Apache Spark.

The library rolls raw road-sensor feeds into 15-minute count tables, turns
stored counts into regular series, detects anomalies with four detectors
(daily seasonal profile, isolation forest, sequence reconstruction error and
one-step forecast error), explains each anomaly with a likely reason and
builds the small tables behind dashboards.  Every operator is a function from
DataFrames to DataFrames so that Catalyst plans the whole job.
"""

__version__ = "0.1.0"
