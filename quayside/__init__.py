"""quayside: a PySpark library for an insurance submissions and claim-call data lake.

It ingests overnight CSV and intraday XML submission feeds, masks and tokenizes ZIP codes,
keeps a keyed current-submissions table as a commit history, reads changes incrementally,
publishes reports, analyses call transcripts and generates synthetic submissions. Every job
is a DataFrame or Structured Streaming plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
