"""storelens: Spark-native analytics for an app-store catalogue and its user reviews.

Every public operator is a ``DataFrame -> DataFrame`` transformation built from
native Spark SQL expressions, so Catalyst can prune, push down and fuse it into
whole-stage generated code. Jobs that write files take their paths as
arguments. Library functions never create a session, change its settings or
collect data rows to the driver; only the command-line runner
(``python -m storelens``) starts a session.
"""

__version__ = "0.1.0"
