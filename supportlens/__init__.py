"""Support-operations analytics on Spark.

Audits the support data of a ride-hailing service (trips, tickets, agent
events, refunds and credits, surveys, experiment assignments), computes
support and cost KPIs, breaks them down by issue, city and ride type, builds
ticket-, trip- and experiment-level marts and evaluates the guided-workflow
A/B test.  Every job is a lazy DataFrame plan; nothing is pulled through the
Spark driver.

Layout:
  sources    table schemas, loading, CSV interchange, publishing named tables
  functions  column expressions: exact rounding, durations, hashing, tails
  operators  reusable DataFrame -> DataFrame building blocks
  plans      the named jobs, each a function of (spark, data_dir)
  streaming  incremental and streaming maintenance of summaries and marts
"""
