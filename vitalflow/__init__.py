"""vitalflow: health-telemetry ingest, layering and governance as Spark jobs.

The package turns stored wearable payload snapshots into typed canonical,
domain and mart tables, validates and de-duplicates incoming ingest requests,
and answers access-control, sync-governance, data-quality and serving queries.
Everything is expressed with the DataFrame / SQL / Structured Streaming API so
that Catalyst plans the work and it scales out with the cluster.

Layout:
  sources/    table readers with declared schemas
  functions/  reusable column expressions (JSON paths, exact decimals, time)
  operators/  DataFrame -> DataFrame building blocks, one module per area
  plans/      jobs that read tables, run operators and write layer tables
  streaming/  Structured Streaming versions of ingest and refresh loops
"""

__version__ = "0.1.0"
