"""brigade: kitchen-workload analytics for takeaway order data on Apache Spark.

The package turns raw restaurant order exports into a prepared table of order
lines, computes historical demand views over it, summarises recent lines in
count-based windows with overload alerts, and merges history with recent
activity into one status view per kitchen station.  It also encodes order
lines as JSON events, decodes and archives an event stream, and analyses
timing logs of encoding runs.

Every job is a composition of DataFrame operations so that Catalyst plans it
and the work is spread over the cluster; the few places that need state
across micro-batches use Structured Streaming.
"""

__version__ = "0.1.0"
