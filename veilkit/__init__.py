"""veilkit: find and pseudonymize personal data in large datasets with Spark.

Layout:

* ``sources``   — discover and read tables (Parquet folders, JDBC databases);
* ``functions`` — Column expressions: keyed hashes, fakes, text helpers;
* ``operators`` — DataFrame jobs: sampling, detection, scrubbing, mappings, reports;
* ``plans``     — whole-dataset anonymization, writers, versioned upserts, ready-made jobs;
* ``streaming`` — the same rewrites on Structured Streaming sources.
"""
