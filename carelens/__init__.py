"""carelens: Spark jobs for customer-service analytics and knowledge-base retrieval.

The package turns raw service-visit, customer and app-telemetry exports into typed,
partitioned tables and KPI views; prepares visit payloads as token-id training sets;
and chunks, embeds and searches a Markdown knowledge base to answer batches of
questions with cited extracts, audit records and citation graphs.

Layout:

* ``functions`` - column expressions (parsing, text, gauge bands) that stay JVM-side.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``sources`` - readers and writers for raw files, tables and stores.
* ``plans`` - end-to-end jobs that compose operators over a folder of input tables.
* ``streaming`` - Structured Streaming versions of the loads and KPIs.
"""

__version__ = "0.1.0"
