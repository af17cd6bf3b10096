"""feedloom: load, shred, publish and check a company-reference data vendor's file deliveries on Spark.

Subpackages:
  sources    - reading raw tables, landing files, ZIP archives, CSV, external databases; publishing tables
  functions  - column expressions: XML tree navigation, casts, title case, address formatting
  operators  - reusable DataFrame operators: XML parsing, quarantine, latest delivery, key pivots, graph grouping
  plans      - the jobs: one function per published table or report
  streaming  - Structured Streaming ingest and transform jobs
"""

__all__ = ["session"]
