"""boxwatch: Spark jobs for fleets of litter-box weight and motion sensors.

The package turns raw load-cell samples, serial logs, camera packets, motion
polls and image files into visits, daily features, trends, anomaly flags and
health alerts.  Every job is a DataFrame transformation; ordered per-device
state machines run as Arrow-batched folds over sorted partitions.
"""

__version__ = "0.1.0"
