"""Windowed analytics over a social-network activity stream, on Spark.

The library reads the raw message captures of three input queues
(friendships, posts, comments) and of the result channels, parses them with
quarantine of bad lines, and computes hour-of-day friendship histograms,
top-10 post and user rankings over event-time windows, data-quality reports
and graph/sketch analytics.  Every operator is a ``DataFrame -> DataFrame``
function shared by batch jobs and Structured Streaming jobs.
"""

__version__ = "0.1.0"
