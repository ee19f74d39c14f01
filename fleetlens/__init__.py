"""fleetlens: Spark jobs for monitoring-inventory reports and network link health.

Two families of work live here:

* inventory: flatten host, process, process-group and service objects from a
  monitoring API, follow their relationships and attach host IP addresses;
* link health: parse interface listings and link-settings probes collected
  from a fleet, choose the interfaces worth watching, and turn probes into
  up/down samples, metric lines, alerts and availability series.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst can prune, push down and plan it.
"""

__all__ = ["session", "schemas"]
