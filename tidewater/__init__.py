"""tidewater: reconcile overlapping daily time-series feeds with Spark.

Raw deliveries land in a bronze layer with lineage, place names are
normalised into join keys, daily lines roll up to months, the two feeds are
aligned side by side with provenance (silver), measures are chosen by feed
precedence and turned into rates (golden), and reports answer KPI, trend and
top-k questions over the result.  Every operator is a lazy DataFrame or
Column function, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
